"""Anomalous motion: how far road users stray from where normal traffic would have gone next.

The move of a track from one frame to the next is forecast from its seven moves
before, by linear functions fitted with least squared error on one day's normal
passes.  The fit needs only sums of products: each task adds them up for its
rows, and a 15 x 15 system is left to solve.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camtrail.operators.kinematics import TRACK_KEYS
from camtrail.operators.passes import passes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS = 7
FEATURES = [f"{axis}{k}" for k in range(STEPS, 0, -1) for axis in ("dx", "dy")]
PASS = [*TRACK_KEYS, "pass"]


def pass_steps(detections: DataFrame, cameras: DataFrame) -> DataFrame:
    """The moves (``dx0``, ``dy0``) of every pass, each with the seven before it (null where there are fewer).

    A frame counts once in a pass.  Cameras missing from ``cameras`` are left
    out.  A pass is one road user's way through a view, so its rows are ordered in one task.
    """
    in_view = detections.join(cameras.select("camera"), "camera", "left_semi").filter(
        "y_min IS NOT NULL AND y_max IS NOT NULL")
    ordered = Window.partitionBy(*PASS).orderBy("at")
    rows = passes(in_view.select(*TRACK_KEYS, "timestamp", "frame_id", "det_idx", "ingested_at", "date", "x_min", "x_max",
                                 "y_min", "y_max"), tie_break=["y_centre"])
    before = F.lag("frame_id").over(ordered)
    rows = rows.withColumn("again", before.eqNullSafe(F.col("frame_id"))).filter("NOT again")
    moves = rows.withColumns({f"d{axis}0": F.col(f"{axis}_centre") - F.lag(f"{axis}_centre").over(ordered) for axis in "xy"})
    return moves.select(*PASS, "at", "timestamp", "frame_id", "date", "dx0", "dy0", *[
        F.lag(f"{name[:2]}0", int(name[2:])).over(ordered).alias(name) for name in FEATURES])


def labelled_passes(steps: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per pass: its first row, number of ``moves`` and ``label`` (null: none).

    ``labels`` are consolidated annotations; the latest that overlaps the pass counts.
    """
    first = F.min(F.struct("at", "timestamp", "frame_id", "date")).alias("first")
    found = steps.groupBy(*PASS).agg(first, F.max("timestamp").alias("ended"), F.count("dx0").alias("moves"))
    notes = labels.select(*TRACK_KEYS, "first_seen", "last_seen", "label")
    latest = (found.join(notes, TRACK_KEYS).filter("first_seen <= ended AND last_seen >= first.timestamp")
              .groupBy(*PASS).agg(F.max_by("label", "first_seen").alias("label")))
    return found.join(latest, PASS, "left").select(
        *PASS, F.col("first.timestamp").alias("first_timestamp"), F.col("first.frame_id").alias("first_frame_id"),
        F.col("first.date").alias("date"), "moves", "label")


def _products(batches):
    """Sums over the rows of all products of forecasting values with each other and with the move."""
    total = np.zeros((len(FEATURES) + 1, len(FEATURES) + 3))
    for batch in batches:
        rows = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in [*FEATURES, "dx0", "dy0"]])
        known = np.vstack([rows[:-2], np.ones(batch.num_rows)])
        total += known @ np.vstack([known, rows[-2:]]).T
    yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})


def fit(moves: DataFrame) -> np.ndarray | None:
    """Weights (values and intercept by x and y) of least squared error; None if ``moves`` do not determine them."""
    total = np.zeros((len(FEATURES) + 1, len(FEATURES) + 3))
    sums = moves.select(*FEATURES, "dx0", "dy0").mapInArrow(_products, "place long, total double").groupBy("place")
    for r in sums.agg(F.sum("total").alias("total")).toLocalIterator():  # one number for each pair of values
        total.flat[r["place"]] = r["total"]
    products, wanted = total[:, :-2], total[:, -2:]
    return np.linalg.solve(products, wanted) if np.linalg.matrix_rank(products) == len(products) else None


def next_step_anomalies(detections: DataFrame, cameras: DataFrame, labels: DataFrame,
                        train_date: str = "2025-05-24") -> tuple[DataFrame, np.ndarray | None]:
    """The mean distance (``score``) of every pass from its forecasts, and the fitted weights.

    Passes with fewer than eight moves are left out.  The weights come from
    passes that began on ``train_date`` and are labelled normal or not at all.
    """
    steps = pass_steps(detections, cameras).checkpoint()  # read for the fit and for the scores
    judged = labelled_passes(steps, labels)
    full = steps.filter(F.col(FEATURES[0]).isNotNull())
    normal = judged.filter((F.col("date") == train_date) & (F.col("label").isNull() | (F.col("label") == "normal")))
    weights = fit(full.join(normal, PASS, "left_semi"))

    def forecast(axis: int) -> Column:
        return sum((F.col(name) * float(v) for name, v in zip(FEATURES, weights[:, axis])), F.lit(float(weights[-1, axis])))

    strayed = F.lit(None).cast("double") if weights is None else F.hypot(F.col("dx0") - forecast(0), F.col("dy0") - forecast(1))
    scores = full.groupBy(*PASS).agg(F.count("*").alias("steps"), F.avg(strayed).alias("score"))
    return judged.join(scores, PASS).select(*TRACK_KEYS, "first_timestamp", "first_frame_id", "steps", "score", "label",
                                            "date"), weights


def store_weights(spark, weights: np.ndarray, train_date: str, path: str) -> None:
    """Append the fitted weights with their training date."""
    rows = [(train_date, name, float(x), float(y)) for name, (x, y) in zip([*FEATURES, "intercept"], weights)]
    (spark.createDataFrame(rows, "train_date string, value string, weight_x double, weight_y double")
     .coalesce(1).write.mode("append").parquet(path))


def separation(scores: DataFrame, train_date: str = "2025-05-24") -> float | None:
    """How well the score tells labelled anomalies from normal passes on other dates (area under the ROC curve, 0.5: by chance)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    judged = scores.filter((F.col("date") != train_date) & F.col("label").isNotNull() & F.col("score").isNotNull()).select(
        "score", (F.col("label") != "normal").cast("double").alias("anomaly"))
    if judged.select("anomaly").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="anomaly").evaluate(judged)
