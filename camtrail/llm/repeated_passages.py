"""Repeated passages: runs of 20 words or more that also stand earlier in the corpus are cut out.

Seeds are winnowed anchors: of every 16 consecutive five-word hashes the
smallest, so that two equal 20-word windows always hold the same anchor at the
same place.  Around each anchor the text is extended both ways over all the
windows that the anchor stands for; that stretch is a segment, and every
window of a document lies in exactly one.

Anchors found in a single document need no more work.  Where an anchor always
has the same segment, all of its later documents repeat the first.  Where its
segments differ, which happens around the ends of a repeat, the 20-word windows
themselves are compared.  Documents are never paired with each other: every
step is an aggregate that keeps the first document of a hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtrail.llm import words as w
from camtrail.sources.tables import table_path

WINDOW = 20
SEED = 5
_NEVER = 2 ** 63 - 1  # stands for a null id, which is later than any other


def segments(words: w.Words) -> dict[str, np.ndarray]:
    """The 20-word windows of each text (start, row, two hashes) and the segment each lies in.

    ``segment`` numbers them; ``anchor`` and ``content`` are the hashes of a
    segment's seed and of all its windows.
    """
    window, whole = w.windows(words, WINDOW)
    start = np.flatnonzero(whole)
    seeds, _ = w.windows(words, SEED)
    smallest = seeds[start]
    at = start.copy()
    for k in range(1, WINDOW - SEED + 1):
        new = seeds[start + k]
        later = new <= smallest
        smallest = np.where(later, new, smallest)
        at[later] = start[later] + k
    opens = np.append(True, at[1:] != at[:-1])[: len(at)]
    begin = np.flatnonzero(opens)
    segment = np.cumsum(opens) - 1
    window = window[start]
    place = (at - start).astype(np.uint64)
    content = np.add.reduceat(w.mix(window ^ (place * np.uint64(0xD1B54A32D192ED03))), begin) if len(begin) else window
    return {"start": start, "row": words.row[start], "window": window, "segment": segment,
            "anchor": smallest[begin], "content": content, "segment_row": words.row[start[begin]]}


def _short(hashes: np.ndarray) -> np.ndarray:
    """Half of a hash, enough to tell apart what already shares a 64-bit key."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _rows(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every list element (null list: none)."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _listed(row: np.ndarray, values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which of the values are in their own row's list."""
    def key(r, v):
        return w.mix(v + r.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))

    return np.isin(key(row, values), key(*_rows(lists)))


def _repeated(found: DataFrame, content: str) -> DataFrame:
    """``key``s of several documents: the first of them, and whether their ``content`` differs."""
    return (found.groupBy("key").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"),
                                     F.min(content).alias("low"), F.max(content).alias("high"))
            .filter("first_doc < last_doc").select("key", "first_doc", (F.col("low") != F.col("high")).alias("differ")))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by blanks) for every row.

    A word goes when a window of 20 words over it also starts earlier: in a
    document of smaller id, or before in the same text.  Windows are judged on
    the input, not on what is left.  Ids must be integers.  Rows that share an
    id do not precede each other, so neither loses words to the other; a null
    id comes after all others.  A null text has no words.
    """
    id_type = docs.schema[doc_id].dataType
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NEVER)).alias("doc"),
                       F.col(text).cast("string").alias("text"))

    def find_segments(batches):
        for batch in batches:
            for ids, texts in ((i, t) for t, i in w.slices(batch.column(1), batch.column(0))):
                s = segments(w.split_words(texts, w.NOT_BLANK))
                own = ids.to_numpy()[s["segment_row"]]
                yield pa.RecordBatch.from_pydict({"doc": own, "key": s["anchor"].view(np.int64),
                                                  "content": _short(s["content"])})

    found = docs.mapInArrow(find_segments, "doc long, key long, content int")
    # Both joins deal out their smaller side anew, by the inverted hash: Spark splits the rows of a
    # hot key only where both sides come straight from a shuffle, not from an aggregate.
    repeated = _repeated(found, "content").select(F.bitwise_not("key").alias("other"), "first_doc", "differ")
    shared = (found.select("doc", "key").join(repeated, F.bitwise_not("key") == F.col("other"))
              .filter("differ OR doc > first_doc"))
    by_doc = shared.groupBy("doc").agg(F.collect_set(F.when(~F.col("differ"), F.col("key"))).alias("repeats"),
                                       F.collect_set(F.when(F.col("differ"), F.col("key"))).alias("unclear"))
    marked = docs.join(by_doc, "doc", "left")  # used twice with the same columns of docs, so texts move once

    def find_windows(batches):
        for batch in batches:
            for texts, ids, unclear in w.slices(batch.column(1), batch.column(0), batch.column(2)):
                words = w.split_words(texts, w.NOT_BLANK)
                s = segments(words)
                open_ = _listed(s["segment_row"], s["anchor"], unclear)[s["segment"]]
                second = w.windows(words, WINDOW, 0xA24BAED4963EE407)[0][s["start"][open_]]
                yield pa.RecordBatch.from_pydict({"doc": ids.to_numpy()[s["row"][open_]],
                                                  "key": s["window"][open_].view(np.int64),
                                                  "content": _short(second)})

    windows = (marked.select("doc", "text", "unclear")
               .mapInArrow(find_windows, "doc long, key long, content int"))
    first = windows.groupBy("key", "content").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
    first = first.filter("first_doc < last_doc").select(F.bitwise_not("key").alias("other"), F.col("content").alias("same"),
                                                        "first_doc")
    later = (windows.join(first, (F.bitwise_not("key") == F.col("other")) & (F.col("content") == F.col("same")))
             .filter("doc > first_doc")
             .groupBy("doc").agg(F.collect_set("key").alias("windows")))

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(texts: pa.Array, repeats: pa.Array, windows: pa.Array) -> pa.Array:
        parts = [_cut(*part) for part in w.slices(texts, repeats, windows)]
        return pa.concat_arrays(parts) if parts else pa.array([], _cut(texts, repeats, windows).type)

    return (marked.join(later, "doc", "left")
            .select(F.nullif("doc", F.lit(_NEVER)).cast(id_type).alias("doc_id"),
                    cut("text", "repeats", "windows").alias("c")).select("doc_id", "c.*"))


def _cut(texts: pa.Array, repeats: pa.Array, windows: pa.Array) -> pa.StructArray:
    words = w.split_words(texts, w.NOT_BLANK)
    s = segments(words)
    goes = _listed(s["segment_row"], s["anchor"], repeats)[s["segment"]]
    goes |= _listed(s["row"], s["window"], windows)
    goes |= w.repeats(w.mix(s["window"] + s["row"].astype(np.uint64)))[1]
    removed = w.covered(s["start"][goes], WINDOW, len(words.row))
    data, kept = words.data.tobytes(), []
    for a, b in zip(words.first[:-1], words.first[1:]):
        left = np.flatnonzero(~removed[a:b]) + a
        kept.append(b" ".join(data[i:j] for i, j in zip(words.start[left].tolist(), words.end[left].tolist())).decode())
    return w.struct({"n_words": np.diff(words.first), "n_removed": w.per_row(removed, words.first),
                     "kept": pa.array(kept, pa.string())})


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and the digest of the words left of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
