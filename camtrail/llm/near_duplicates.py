"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from MinHash banding: every two distinct texts that share a
band are compared on their full shingle sets.  Texts are dealt into blocks of
bounded size, and each two blocks with a band in common are compared at once by
a matrix product, so a large group is split over many tasks and its pairs never
become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camtrail.functions.joins import bounded_broadcast
from camtrail.llm import words as w
from camtrail.llm.components import connected_components
from camtrail.session import checkpoint_root
from camtrail.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999  # chance that a pair at exactly SIMILARITY shares a band
ROWS = 6        # hashes per band; more let fewer dissimilar texts through and need more bands
BLOCK = 256     # texts of a block, about
_COLUMNS = 4096  # shingles per matrix product


def bands_for(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS) -> int:
    """Bands of ``rows`` MinHashes that a pair of this similarity shares one of with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)))


def shingles(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in row order and where each row's begin; a shorter text is one shingle."""
    n_words = np.diff(words.first)
    hashes, whole = w.windows(words, SHINGLE)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    alone = [np.bitwise_xor.reduce(words.hash[words.first[r]: words.first[r + 1]]
                                   * np.arange(1, 2 * n_words[r], 2, dtype=np.uint64)) for r in short]
    row = np.concatenate([words.row[: len(hashes)][whole], short])
    order = np.argsort(row, kind="stable")
    hashes = np.concatenate([hashes[whole], w.mix(np.array(alone, np.uint64))])[order]
    return hashes, np.searchsorted(row[order], np.arange(len(n_words) + 1))


def signatures(texts: pa.Array, rows: int, bands: int) -> tuple[pa.Array, pa.Array]:
    """A 16-byte key of each text's word sequence and its band hashes (null: no words)."""
    keys, found = [], []
    factors = np.random.default_rng(11).integers(1, 2 ** 63, (rows * bands, 2), np.uint64) * np.uint64(2) + np.uint64(1)
    for (part,) in w.slices(texts):
        words = w.split_words(part, w.ALPHANUMERIC, fold_case=True)
        hashes, first = shingles(words)
        filled = np.flatnonzero(np.diff(first))
        place = (np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))).astype(np.uint64)
        key = np.zeros((len(part), 2), np.uint64)
        band = np.zeros((len(filled), bands), np.uint64)
        if len(filled):
            starts = words.first[filled]
            for k, salt in enumerate((0x8CB92BA72F3D8DD7, 0xABC98388FB8FAC03)):
                key[filled, k] = np.add.reduceat(w.mix(words.hash ^ (place * np.uint64(salt))), starts)
            for k, (a, b) in enumerate(factors):
                lowest = np.minimum.reduceat(w.mix(hashes * a + b) if rows == 1 else (hashes ^ b) * a, first[filled])
                band[:, k // rows] = w.mix(band[:, k // rows] * np.uint64(31) + lowest + np.uint64(k // rows))
        has_words = np.isin(np.arange(len(part)), filled)
        keys.append(pa.array([k if ok else None for k, ok in zip((r.tobytes() for r in key), has_words)], pa.binary()))
        offsets = np.concatenate([[0], np.cumsum(has_words * bands)]).astype(np.int32)
        found.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(band.ravel().view(np.int64))))
    return (pa.concat_arrays(keys), pa.concat_arrays(found)) if keys else (
        pa.array([], pa.binary()), pa.array([], pa.list_(pa.int64())))


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[place] > 1
    column, row = (np.cumsum(count > 1) - 1)[place[common]], row[common]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        part = slice(*np.searchsorted(column, [at, at + _COLUMNS]))
        held = np.zeros((len(sets), min(_COLUMNS, column[-1] + 1 - at)), np.float32)
        held[row[part], column[part] - at] = 1
        shared += held @ held.T
    return shared


def _linked(sets: list[np.ndarray], block: np.ndarray, copies: np.ndarray,
            similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Documents that each text of one block, or of two, is linked to, and the first text it is joined with.

    Of two blocks only texts from different ones are compared.
    """
    size = np.array([len(x) for x in sets])
    shared = shared_shingles(sets)
    alike = shared / (size[:, None] + size - shared) >= similarity
    alike &= block[:, None] != block if (block != block[0]).any() else ~np.eye(len(sets), dtype=bool)
    root, before = np.arange(len(sets)), None
    while before is None or (root != before).any():
        before, root = root, np.minimum(root, np.where(alike, root, len(sets)).min(1))
    return alike @ copies, root


def _compared(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows (``low``, ``high``, ``block``, ``copies``, ``key``, ``text``) of the same two blocks."""
    def links(keys: list, sets: list, numbers: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
        out = []
        for a, b in zip(runs[:-1], runs[1:]):
            if b - a > 1:
                n, root = _linked(sets[a:b], numbers[a:b, 2], numbers[a:b, 3], similarity)
                out += [(keys[a + i], keys[a + root[i]], n[i]) for i in np.flatnonzero(n)]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(
            (pa.binary(), pa.binary(), pa.int64()))], ["a", "b", "links"])

    keys, sets, numbers = [], [], np.zeros((0, 4), np.int64)
    for batch in batches:
        for (part,) in w.slices(batch.column(5)):
            hashes, first = shingles(w.split_words(part, w.ALPHANUMERIC, fold_case=True))
            sets += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        keys += batch.column(4).to_pylist()
        numbers = np.concatenate([numbers, np.stack([batch.column(k).to_numpy() for k in range(4)], 1)])
        new = (numbers[1:, :2] != numbers[:-1, :2]).any(1)
        runs = np.concatenate([[0], np.flatnonzero(new) + 1])
        yield links(keys, sets, numbers, runs)
        keys, sets, numbers = keys[runs[-1]:], sets[runs[-1]:], numbers[runs[-1]:]  # may go on in the next batch
    yield links(keys, sets, numbers, np.array([0, len(keys)]))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links``, ``text_hash`` and ``first`` for every row of ``docs``.

    ``class_id`` is the smallest id of the documents joined by chains of
    links.  ``n_links`` counts the other documents with the same words and
    those of every similar text; a pair at exactly ``similarity`` is found with
    probability ``recall``, more similar ones with a higher one.

    A text without words (null included) is like no other: its class is its
    own id.  Rows that repeat an id count as documents of their own.  Null ids
    form classes like any other; a class of null ids alone has a null id.
    Needs ``spark.checkpoint.dir``.
    """
    checkpoint_root(docs.sparkSession)
    bands = bands_for(similarity, recall)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def sign(batches):
        for batch in batches:
            keys, found = signatures(batch.column(1), ROWS, bands)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), keys, found],
                                             ["doc_id", "text_hash", "key", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
              .mapInArrow(sign, f"doc_id {id_type}, text_hash long, key binary, bands array<bigint>").checkpoint())
    texts = (signed.filter("key IS NOT NULL").groupBy("key")
             .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")))
    member = texts.select("key", F.explode("bands").alias("band"))
    shared = member.groupBy("band").count().filter("count > 1")
    member = member.join(shared, "band").checkpoint()
    blocks = _blocks(member).checkpoint()

    # Whole texts of all candidates, one row for each distinct text.
    wanted = blocks.select("key").distinct().join(texts.select("key", "first_id", "copies"), "key")

    def with_key(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, signatures(batch.column(1), 1, 1)[0]],
                                             ["doc_id", "text", "key"])

    keyed = docs.mapInArrow(with_key, f"doc_id {id_type}, text string, key binary").filter("key IS NOT NULL")
    candidates = (keyed.join(wanted, "key").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
                  .select("key", "copies", "text").dropDuplicates(["key"]))  # rows may repeat

    links = (blocks.join(candidates, "key").select("low", "high", "block", "copies", "key", "text")
             .repartition("low", "high").sortWithinPartitions("low", "high")
             .mapInArrow(lambda batches: _compared(batches, similarity), "a binary, b binary, links long").checkpoint())
    return _report(signed, texts.drop("bands"), links, connected_components(links))


def _blocks(member: DataFrame) -> DataFrame:
    """The pairs of blocks (``low``, ``high``) in which each ``key`` is compared, and its own ``block``.

    A text belongs to the largest of its bands, which is split into blocks of
    about ``BLOCK`` texts by hash.  It meets its own block and every other one
    that has a text in one of its bands.
    """
    homes = member.groupBy("key").agg(F.max(F.struct("count", "band")).alias("most")).select("key", "most.band")
    sizes = homes.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    own = homes.join(sizes, "band").select("key", F.xxhash64("band", F.pmod(F.xxhash64("key"), "parts")).alias("block"))
    member = member.join(own, "key").select("band", "key", "block")
    present = member.groupBy("band").agg(F.collect_set("block").alias("others"))
    met = (member.join(present, "band").groupBy("key", "block")
           .agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")))
    return (met.select("key", "block", F.explode("others").alias("other"))
            .select("key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _report(signed: DataFrame, texts: DataFrame, links: DataFrame, classes: DataFrame) -> DataFrame:
    named = (classes.join(texts, F.col("node") == F.col("key")).groupBy("component")
             .agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "key")).alias("lead"))
             .select("component", F.col("lead.first_id").alias("class_id"), F.col("lead.key").alias("lead_key")))
    linked = links.groupBy("a").agg(F.sum("links").alias("links"))
    alone = F.col("component").isNull()
    known = (texts.join(classes.join(named, "component"), F.col("key") == F.col("node"), "left")
             .join(linked, F.col("key") == F.col("a"), "left")
             .filter("copies > 1 OR component IS NOT NULL")
             .select("key", F.when(alone, F.col("first_id")).otherwise(F.col("class_id")).alias("class_id"),
                     (alone | (F.col("key") == F.col("lead_key"))).alias("lead"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    unlike = F.col("n_links").isNull()
    return (signed.select("doc_id", "text_hash", "key").join(known, "key", "left")
            .select("doc_id", F.when(unlike, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_hash",
                    (unlike | (F.col("lead") & F.col("doc_id").eqNullSafe(F.col("class_id")))).alias("first")))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but the first document of each class.

    Of repeated rows one stays, unless the text has no words.
    """
    classes = near_duplicate_classes(docs, doc_id, text).checkpoint()

    def rows(keys: DataFrame) -> tuple[DataFrame, Column]:
        keys = keys.select(F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash")).distinct()
        return bounded_broadcast(keys), (docs[doc_id].eqNullSafe(keys["key_id"])
                                         & (F.xxhash64(docs[text].cast("string")) == keys["key_hash"]))

    left = docs.join(*rows(classes.filter("NOT first")), "left_anti")
    repeated = (classes.filter("first AND n_links > 0").groupBy("doc_id", "text_hash").count().filter("count > 1"))
    if repeated.isEmpty():
        return left
    return (left.join(*rows(repeated), "left_anti")
            .union(left.join(*rows(repeated), "left_semi").dropDuplicates([doc_id, text])))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "n_links")
