"""Association of boxes across consecutive frames by overlap, and chains built from it.

This is the tracker-independent association step: boxes of frame f and frame
f + 1 of one camera are paired by intersection over union, keeping mutually
best pairs, and chains of pairs rebuild tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NODE = ["camera", "timestamp", "frame_id", "det_idx"]
BOX = ["x_min", "y_min", "x_max", "y_max"]


def association_nodes(detections: DataFrame) -> DataFrame:
    """Distinct boxes keyed by (camera, timestamp, frame_id, det_idx); earliest arrival wins."""
    complete = F.lit(True)
    for c in NODE + BOX:
        complete = complete & F.col(c).isNotNull()
    first = F.min(F.struct("ingested_at", "track_id", *BOX))
    return (detections.filter(complete).groupBy(*NODE).agg(first.alias("_f"))
            .select(*NODE, "_f.track_id", *[F.col(f"_f.{c}").alias(c) for c in BOX]))


def _iou(a: str, b: str):
    ix = F.greatest(F.least(F.col(f"{a}x_max"), F.col(f"{b}x_max")) - F.greatest(F.col(f"{a}x_min"),
                                                                                F.col(f"{b}x_min")), F.lit(0.0))
    iy = F.greatest(F.least(F.col(f"{a}y_max"), F.col(f"{b}y_max")) - F.greatest(F.col(f"{a}y_min"),
                                                                                F.col(f"{b}y_min")), F.lit(0.0))
    inter = ix.cast("double") * iy.cast("double")

    def area(p):
        return ((F.col(f"{p}x_max") - F.col(f"{p}x_min")).cast("double")
                * (F.col(f"{p}y_max") - F.col(f"{p}y_min")).cast("double"))
    union = area(a) + area(b) - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Box pairs of frames f and f + 1 of a camera at most one second apart, with IoU.

    The join key is (camera, next frame id, second): the later box is looked
    up at the same second and at the next one, two equi-joins instead of a
    range join, so a busy camera spreads over its seconds.
    """
    a = nodes.select(*[F.col(c).alias(f"a_{c}") for c in nodes.columns])
    b = nodes.select(*[F.col(c).alias(f"b_{c}") for c in nodes.columns])
    parts = []
    for step in (0, 1):
        cond = ((F.col("a_camera") == F.col("b_camera")) & (F.col("b_frame_id") == F.col("a_frame_id") + 1)
                & (F.col("b_timestamp") == F.col("a_timestamp") + F.make_dt_interval(secs=F.lit(step))))
        parts.append(a.join(b, cond))
    pairs = parts[0].unionByName(parts[1])
    return pairs.withColumn("iou", _iou("a_", "b_"))


def iou_pairs(detections: DataFrame, min_iou: float = 0.3) -> DataFrame:
    """Mutually best box pairs across consecutive frames with IoU at least ``min_iou``."""
    pairs = candidate_pairs(association_nodes(detections)).filter(F.col("iou") >= F.lit(float(min_iou)))
    a_key = [F.col(f"a_{c}") for c in NODE]
    b_key = [F.col(f"b_{c}") for c in NODE]
    # Ties go to the smaller box position, then to the earlier frame time.
    best_b = F.row_number().over(Window.partitionBy(*a_key).orderBy(F.desc("iou"), F.col("b_det_idx"),
                                                                    F.col("b_timestamp")))
    best_a = F.row_number().over(Window.partitionBy(*b_key).orderBy(F.desc("iou"), F.col("a_det_idx"),
                                                                    F.col("a_timestamp")))
    kept = pairs.withColumn("_ra", best_b).withColumn("_rb", best_a).filter((F.col("_ra") == 1) & (F.col("_rb") == 1))
    return kept.select(
        F.col("a_camera").alias("camera"), F.col("a_frame_id").alias("frame_id"),
        F.col("a_timestamp").alias("timestamp"), F.col("a_det_idx").alias("det_idx"),
        F.col("b_timestamp").alias("next_timestamp"), F.col("b_det_idx").alias("next_det_idx"),
        F.col("a_track_id").alias("track_id"), F.col("b_track_id").alias("next_track_id"), "iou",
        (F.col("a_track_id") == F.col("b_track_id")).alias("same_track"))


def track_stitching(spark: SparkSession, detections: DataFrame, min_iou: float = 0.3) -> DataFrame:
    """Chains of mutually best pairs, each node with its chain's first node and size.

    Mutual-best pairs give every box at most one predecessor and one
    successor, so components are chains.  Each node points to its
    predecessor; pointer jumping (each round replaces a pointer by its
    pointer's pointer) reaches the chain head in log2(chain length) rounds of
    one equi-join each.  Lineage is cut with ``checkpoint()`` (reliable, in
    ``spark.checkpoint.dir``) every round so a lost executor never recomputes
    earlier rounds.
    """
    from camtrail.session import checkpoint_root

    checkpoint_root(spark)
    nodes = association_nodes(detections).select(*NODE, "track_id")
    pairs = iou_pairs(detections, min_iou)
    key = F.struct(*[F.col(c) for c in NODE])
    nxt = F.struct(F.col("camera"), F.col("next_timestamp").alias("timestamp"),
                   (F.col("frame_id") + 1).alias("frame_id"), F.col("next_det_idx").alias("det_idx"))
    pred = pairs.select(nxt.alias("node"), key.alias("ptr"))
    ptr = (nodes.select(key.alias("node"))
           .join(pred, "node", "left")
           .select("node", F.coalesce("ptr", "node").alias("ptr"), (F.col("ptr").isNotNull()).alias("active"))
           .checkpoint())
    while not ptr.filter("active").isEmpty():
        hop = ptr.select(F.col("node").alias("_n"), F.col("ptr").alias("_p"), F.col("active").alias("_a"))
        ptr = (ptr.join(hop, ptr["ptr"] == hop["_n"], "left")
               .select("node", F.when(F.col("active"), F.col("_p")).otherwise(F.col("ptr")).alias("ptr"),
                       (F.col("active") & F.coalesce(F.col("_a"), F.lit(False))).alias("active"))
               .checkpoint())
    sizes = ptr.groupBy(F.col("ptr").alias("_head")).agg(F.count(F.lit(1)).alias("chain_size"))
    out = ptr.join(sizes, ptr["ptr"] == sizes["_head"])
    nodes_k = nodes.select(key.alias("_node"), "track_id")
    out = out.join(nodes_k, out["node"] == nodes_k["_node"])
    return out.select(F.col("node.camera").alias("camera"), F.col("node.timestamp").alias("timestamp"),
                      F.col("node.frame_id").alias("frame_id"), F.col("node.det_idx").alias("det_idx"),
                      "track_id", F.col("ptr.timestamp").alias("chain_timestamp"),
                      F.col("ptr.frame_id").alias("chain_frame_id"), F.col("ptr.det_idx").alias("chain_det_idx"),
                      "chain_size")
