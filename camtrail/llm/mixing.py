"""Mixing sources to target weights.

Every document gets a fixed hash.  A source's budget is met by all documents
below a threshold, which histograms of words by hash find without sorting: the
first shows the bucket that the budget ends in, the next ones split only that
bucket.  Thresholds nest, so a larger budget keeps all that a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camtrail.functions.joins import bounded_broadcast
from camtrail.session import checkpoint_root
from camtrail.sources.tables import table_path

WEIGHTS = (5, 2, 1)
SHARE = 1.5        # words of the mix for each word of the input
MAX_REPEATS = 2    # a source is taken this many times at most
BUCKET_BITS = 10   # each histogram has 1024 buckets a source
LEVELS = 4


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII blanks (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, cap: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to a table with one ``source`` and ``source_size`` per row.

    Sources in code-point order, null last, weigh ``weights`` in turn and get
    ``share`` of all words by weight.  None gets more than ``cap`` times its
    size; what is over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")  # one short row for each source
    cycle = F.array(*[F.lit(float(x)) for x in weights])
    weighed = (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * F.lit(float(cap))))
    # Sources with the least cap for their weight fill up first.  What the others get per weight,
    # if all before a source are full, is largest at the first source that does not fill up.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_ = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (weighed.withColumn("level", left / open_)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _key(doc_id: str, text: str) -> Column:
    """Place of a document in the order in which its source is taken."""
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(text).cast("string"), F.lit("mix"))


def thresholds(sized: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, cap: int = MAX_REPEATS) -> DataFrame:
    """For each source how often it is taken ``whole``, and the hash ``prefix`` below which documents count once more.

    ``sized`` has ``source``, ``size`` and ``hash`` of every document.
    """
    wanted = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, cap)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (wanted.withColumn("whole", whole)
             .select(F.col("source").alias("of"), "source_size", "target", "whole",
                     (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"),
                     F.lit(0).cast("long").alias("prefix")).checkpoint())
    for level in range(LEVELS):
        state = _refined(sized, state, level * BUCKET_BITS).checkpoint()
    return state


def _copies(key: Column) -> Column:
    near = F.shiftrightunsigned(key, 64 - LEVELS * BUCKET_BITS)
    return (F.col("mix.whole") + (near < F.col("mix.prefix")).cast("int")).cast("int")


def _sized(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                       n_words(F.col(text).cast("string")).alias("size"), _key(doc_id, text).alias("hash")).checkpoint()


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **budget) -> DataFrame:
    """How often the mix takes every document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    All documents of a source are taken as often as fits its target whole, and
    those below its threshold once more; a source misses its target by less
    than one document.  The choice depends only on ids and texts.  Rows that
    are equal in both are taken alike.  Null ids and a null source are values
    like any other; a text without words has size 0.  ``budget`` goes to
    ``thresholds``.  Needs ``spark.checkpoint.dir``.
    """
    sized = _sized(docs, doc_id, text, source)
    return (sized.join(bounded_broadcast(thresholds(sized, **budget)).alias("mix"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", _copies(F.col("hash")).alias("copies")))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **budget) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    state = thresholds(_sized(docs, doc_id, text, source), **budget)
    number = max(docs.columns, key=len) + "_"  # a name that no column has
    times = F.sequence(F.lit(1), _copies(_key(f"docs.{doc_id}", f"docs.{text}")))
    return (docs.alias("docs").join(bounded_broadcast(state).alias("mix"),
                                    F.col(f"docs.{source}").cast("string").eqNullSafe(F.col("mix.of")))
            .filter(_copies(_key(f"docs.{doc_id}", f"docs.{text}")) > 0)
            .select("docs.*", F.explode(times).alias(number)).drop(number))


def _refined(sized: DataFrame, state: DataFrame, bits: int) -> DataFrame:
    """Thresholds with ``BUCKET_BITS`` more bits; ``left`` is what the documents below them leave of the budget."""
    here = F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")
    bucket = F.shiftrightunsigned("hash", 64 - bits - BUCKET_BITS)
    histogram = (sized.join(bounded_broadcast(state.select("of", "prefix")),
                            F.col("source").eqNullSafe(F.col("of")) & (here == F.col("prefix")))
                 .groupBy("of", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
    upto = Window.partitionBy("of").orderBy("bucket")  # at most 1024 rows a source
    filled = histogram.withColumn("total", F.sum("words").over(upto)).withColumnRenamed("of", "in")
    joined = state.join(filled, F.col("of").eqNullSafe(F.col("in")), "left")
    fits = F.col("total") <= F.col("left")
    # Buckets without documents have no row: the budget ends in the first one there is that does not fit.
    return (joined.groupBy("of", "source_size", "target", "whole", "left", "prefix")
            .agg(F.min(F.when(~fits, F.col("bucket"))).alias("split"), F.max("bucket").alias("last"),
                 F.max(F.when(fits, F.col("total"))).alias("total"))
            .select("of", "source_size", "target", "whole", (F.col("left") - F.coalesce("total", F.lit(0))).alias("left"),
                    F.coalesce("split", F.col("last") + 1, F.shiftleft("prefix", BUCKET_BITS)).alias("prefix")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
