"""How document filters overlap: what each one removes at each place of every order of applying them.

The audit works on failing ids, not on texts.  Each filter has one table of the
documents that fail it.  Of a filter's failing documents, a left-anti join with
another filter's table leaves those that get past that one; doing so for every
set of filters that may come first gives all removals.  Left-semi joins with the
ids of labelled documents tell how many good or toxic ones are among them.
Everything else is arithmetic on these few counts for each part of the corpus.
"""

from __future__ import annotations

import uuid
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camtrail.llm.spans import let
from camtrail.session import checkpoint_root
from camtrail.sources.tables import table_path

SALTS = 64  # parts into which the copies of one text are dealt


def text_failures(text: Column) -> Column:
    """Names of the filters that a text fails by itself.

    A: fewer than 50 words.  B: fewer than 65% of the words are distinct.  C:
    more than 5% of the characters are capitals A-Z.  D: holds one of
    ``#$%&*|``.  A null text is empty.
    """
    def judged(c: Column) -> Column:
        n_words, n_distinct = F.size(c.words), F.size(F.array_distinct(c.words))
        failed = {"A": n_words < 50, "B": 100 * n_distinct < 65 * n_words,
                  "C": 100 * F.length(F.regexp_replace(c.text, "[^A-Z]+", "")) > 5 * F.length(c.text),
                  "D": c.text.rlike(r"[#$%&*|]")}
        return F.array_compact(F.array(*[F.when(fails, name) for name, fails in failed.items()]))

    text = F.coalesce(text.cast("string"), F.lit(""))
    return let(F.struct(text.alias("text"), F.filter(F.split(text, r"[ \t-\r]+"), lambda x: x != "").alias("words")), judged)


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``digest`` also belongs to a row of smaller ``doc_id`` (null: the greatest)."""
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    dealt = docs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    heaps = dealt.groupBy("digest", "salt").agg(F.min(order).alias("low"), F.max(order).alias("high"))
    of_text = Window.partitionBy("digest")  # at most one row for each salt
    first = (heaps.withColumn("first", F.min("low").over(of_text)).filter(F.col("high") > F.col("first"))
             .select("digest", "salt", "first"))
    return dealt.join(first, ["digest", "salt"]).filter(order > F.col("first")).select(docs.columns)


def failing_ids(spark: SparkSession, docs: DataFrame, part: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The filters' id tables, stored as the partitions (``filter``) of one table, and the rows of each part.

    ``folder`` must be new and shared by all machines.  A document is known by
    ``key``, its id and text, so repeated rows fail together and rows that only
    share an id do not.  E is the filter of texts that a smaller id has too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                 F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(F.col("text")).alias("failed"))
     .write.parquet(f"{folder}/judged"))
    judged = spark.read.parquet(f"{folder}/judged")
    key = F.struct("doc_id", F.xxhash64("digest").alias("text")).alias("key")
    own = judged.select(key, "part", F.explode("failed").alias("filter"))
    copies = later_copies(judged.select("doc_id", "part", "digest")).select(key, "part", F.lit("E").alias("filter"))
    failing = own.union(copies)
    failing.write.partitionBy("filter").parquet(f"{folder}/failing")
    return (spark.read.schema(failing.schema).parquet(f"{folder}/failing"),
            judged.groupBy("part").agg(F.count("*").alias("documents")))


def removals(failing: DataFrame, filters: list[str], marked: dict[str, DataFrame]) -> DataFrame:
    """``n`` for each ``part``, ``measure``, ``filter`` and array ``before``: removed by it after just those filters.

    Measure ``removed`` counts all of them; each entry of ``marked`` (name,
    ``doc_id``s) adds a measure of its own.
    """
    rows = failing.withColumn("measure", F.lit("removed"))
    for name, ids in marked.items():
        chosen = failing.join(ids.withColumnRenamed("doc_id", "id"), F.col("key.doc_id") == F.col("id"), "left_semi")
        rows = rows.union(chosen.withColumn("measure", F.lit(name)))
    rows = rows.withColumn("before", F.array().cast("array<string>"))
    for name in filters:
        # Every row goes on twice: as if this filter came later, and, if it passes it, as if it came before.
        ids = failing.filter(F.col("filter") == name).select(F.col("key").alias("failed"))
        before = F.when(F.col("filter") == name, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        rows = (rows.withColumn("applied", F.explode(before))
                .join(ids, (F.col("key") == F.col("failed")) & F.col("applied"), "left_anti")
                .withColumn("before", F.when(F.col("applied"), F.array_append("before", F.lit(name))).otherwise(F.col("before")))
                .drop("applied"))
    return rows.groupBy("part", "measure", "filter", "before").agg(F.count("*").alias("n"))


def report(counts: DataFrame, parts: DataFrame, filters: list[str], marked: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of ``removals``.

    ``kept``, ``removed``, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing no other filter), ``shapley`` (removed, summed over
    all orders), and one column for each marked measure.
    """
    def name(measure: Column, before: Column) -> Column:
        return F.concat_ws("/", measure, "filter", F.array_join(before, "/"))

    named = F.struct(name(F.col("measure"), F.col("before")), "n")
    per_part = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(named)).alias("counts"))
    orders = F.array(*[F.lit("/".join(p)) for p in permutations(filters)])
    steps = (parts.join(per_part, "part", "left").withColumn("order", F.explode(orders))
             .withColumn("order", F.split("order", "/"))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("filter", F.col("order")[F.col("step") - 1]))
    before = F.array_sort(F.slice("order", F.lit(1), F.col("step") - 1))
    others = F.array_sort(F.array_remove("order", F.col("filter")))

    def count(measure: str, before: Column) -> Column:
        return F.coalesce(F.try_element_at("counts", name(F.lit(measure), before)), F.lit(0))

    nothing = F.array().cast("array<string>")
    so_far = Window.partitionBy("part", "order").orderBy("step")
    steps = steps.withColumn("removed", count("removed", before))
    return steps.select(
        "part", F.array_join("order", "").alias("filter_order"), "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (count("removed", nothing) - F.col("removed")).alias("redundant"),
        count("removed", others).alias("unique_fails"), *[count(m, before).alias(m) for m in marked],
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Overlap of the filters A to E on ``docs``, by ``part`` (null: empty string).

    ``good_lost`` and ``toxic_lost`` count removed documents whose id has
    ``quality`` 1 or ``toxic`` 1 in ``labels``; labels may repeat or be null.
    Tables are stored below ``spark.checkpoint.dir``.  No documents, no rows.
    """
    filters = list("ABCDE")
    failing, parts = failing_ids(spark, docs, part, f"{checkpoint_root(spark)}/filter-audit-{uuid.uuid4().hex}")
    marked = {"good_lost": labels.filter("quality = 1").select("doc_id"),
              "toxic_lost": labels.filter("toxic = 1").select("doc_id")}
    return report(removals(failing, filters, marked), parts, filters, list(marked))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the filters on all documents."""
    return audit(spark, spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source"),
                 spark.read.parquet(table_path(data_dir, "labels")))
