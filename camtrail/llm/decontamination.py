"""Benchmark decontamination: passages of benchmark items inside training documents.

Items are cut into windows of 13 words.  A window can only stand in a document
that holds its rarest word, so only that word is looked up: documents are
joined on it, the window is laid over the text at the implied place, and all of
its words are compared.  Rarity is counted over all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camtrail.functions.joins import bounded_broadcast
from camtrail.session import checkpoint_root
from camtrail.sources.tables import table_path

WINDOW = 13
MIN_HIT_SHARE = 20        # contaminated from one hit word in this many
MAX_WINDOWS = 50_000      # windows broadcast at a time, about 20 MB; more are searched in several passes
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    """Lower-case words; a text that begins or ends with other characters has an empty word there."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _GAP, -1)


def _count(words: Column) -> Column:
    return (F.size(words) - F.when(words[0] == "", 1).otherwise(0)
            - F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0))


def _windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """Every item's windows: ``item``, ``window`` (13 words, or all of a shorter item)."""
    words = F.filter(_split(F.col(text).cast("string")), lambda x: x != "")
    return (benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), words.alias("words"))
            .filter(F.size("words") > 0)
            .select("item", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1))))
                    .alias("at"))
            .select("item", F.slice("words", F.col("at"), F.lit(WINDOW)).alias("window")).distinct())


def _parts(windows: DataFrame) -> list[DataFrame]:
    """The windows in parts that are small enough to broadcast."""
    n = -(-windows.count() // MAX_WINDOWS)
    number = F.pmod(F.xxhash64("item", "window"), F.lit(2 * n))  # twice as many, since they vary in size
    return [windows] if n <= 1 else [windows.filter(number == k) for k in range(2 * n)]


def _with_rarest_word(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Adds the word of each window that the fewest places in ``words`` hold, hashed, and where it stands."""
    each = windows.select("item", "window", F.posexplode("window").alias("offset", "word"))
    wanted = F.broadcast(each.select(F.xxhash64("word").alias("hash")).distinct())  # 13 for each window at most
    places = (words.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("hash"))
              .join(wanted, "hash").groupBy("hash").count())
    return (each.withColumn("hash", F.xxhash64("word")).join(places, "hash")  # without places it is in no document
            .groupBy("item", "window").agg(F.min(F.struct("count", "offset", "hash")).alias("rarest"), F.count("*").alias("n"))
            .filter(F.col("n") == F.size("window"))
            .select("item", "window", "rarest.offset", "rarest.hash"))


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What every document shares with the benchmark.

    ``doc_id``, ``text_hash`` (which with the id names a row by content),
    ``n_words``, ``n_hit`` (words inside any window that occurs), ``items``
    (ids of the items with such windows, as sorted strings) and
    ``contaminated``: at least one word in 20 is hit.  Null and empty texts
    have no words; an item without words occurs nowhere; repeated rows get
    equal results; a null item id counts as an empty string.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text).cast("string")).alias("text_hash"),
                       _split(F.col(text).cast("string")).alias("words"))

    def occurrences(windows: DataFrame) -> DataFrame:
        indexed = F.broadcast(_with_rarest_word(windows, docs))  # at most MAX_WINDOWS rows
        placed = docs.select("*", F.posexplode("words").alias("pos", "word"))
        begin = F.col("pos") - F.col("offset")
        return (placed.join(indexed, (F.xxhash64("word") == F.col("hash")) & (begin >= 0)
                            & (begin + F.size("window") <= F.size("words"))
                            & (F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window")))
                .select("doc_id", "text_hash", "item", begin.alias("start"), (begin + F.size("window")).alias("end")))

    def union_length(ranges: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
        return F.aggregate(F.array_sort(ranges), start, lambda seen, r: F.struct(
            F.greatest(seen["end"], r["end"]).alias("end"),
            (seen["hit"] + F.greatest(r["end"] - F.greatest(seen["end"], r["start"]), F.lit(0))).alias("hit")),
            lambda seen: seen["hit"])

    found = reduce(DataFrame.union, [occurrences(part) for part in _parts(_windows(benchmark, item_id, item_text))])
    hits = (found.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
            .agg(F.collect_set(F.struct("start", "end")).alias("ranges"), F.collect_set("item").alias("items"))
            .select("hit_id", "hit_hash", union_length(F.col("ranges")).alias("n_hit"), F.sort_array("items").alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    counted = docs.select("doc_id", "text_hash", _count(F.col("words")).cast("long").alias("n_words"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit * MIN_HIT_SHARE >= F.col("n_words"))).alias("contaminated")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    checkpoint_root(docs.sparkSession)
    found = (contamination(docs, benchmark, doc_id, text).filter("contaminated")
             .select(F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash")).distinct().checkpoint())
    return docs.join(bounded_broadcast(found), docs[doc_id].eqNullSafe(found["key_id"])
                     & (F.xxhash64(docs[text].cast("string")) == found["key_hash"]), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
