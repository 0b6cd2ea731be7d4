"""Mixing sources of about as many documents as a histogram has buckets."""

from pyspark.sql import functions as F

from camtrail.llm import mixing


def test_small_source_misses_its_target_by_less_than_a_document(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                   F.concat(F.lit("s"), F.col("id") % 60).alias("source"))
    taken = (mixing.mix(docs).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")))
    assert all(0 <= r.target - r.taken < 3 for r in taken.collect())
