"""Near misses: pairs of road users that pass very close to each other in one camera's view.

Between two boxes a road user is taken to move in a straight line, evenly over
the frames.  The distance of two such moves has one smallest value, which is
solved exactly.  Moves are compared only where both come into the same cell of
the view within the same few frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camtrail.functions.exprs import centre
from camtrail.operators.tracking import clean_boxes, stretches

RUN = ["camera", "run"]
TRACK = [*RUN, "track_id"]
PAIR = [*RUN, "track_a", "track_b"]
MOVE = ["start", "end", "x", "y", "dx", "dy"]
LEAD = 10       # frames before the closest moment from which the closing distance is taken
SLOT = 8        # frames
CELL = 64.0     # pixels


def track_moves(detections: DataFrame) -> DataFrame:
    """Moves between successive boxes of each track in each run of its camera.

    A move lasts from frame ``start`` to ``end``, begins at ``x``, ``y`` and
    goes ``dx``, ``dy`` pixels a frame.  The first box of a track is a move of
    its own that ends where it starts.  A track in a run is one road user's time
    in view, so its boxes are ordered in one task.
    """
    place = F.struct("det_idx", centre("x_min", "x_max").alias("x"), centre("y_min", "y_max").alias("y"))
    clean = clean_boxes(detections).checkpoint()  # read several times to number the runs
    boxes = (stretches(clean).groupBy(*TRACK, "frame_id")
             .agg(F.min("timestamp").alias("timestamp"), F.min(place).alias("box"))
             .select(*TRACK, "frame_id", "timestamp", "box.x", "box.y"))
    in_view = Window.partitionBy(*TRACK).orderBy("frame_id")
    before = {c: F.coalesce(F.lag(c).over(in_view), c) for c in ("frame_id", "x", "y")}
    frames = F.greatest(F.col("frame_id") - before["frame_id"], F.lit(1))
    return boxes.select(
        *TRACK, "timestamp", before["frame_id"].alias("start"), F.col("frame_id").alias("end"), before["x"].alias("x"),
        before["y"].alias("y"), *[((F.col(c) - before[c]) / frames).alias(f"d{c}") for c in ("x", "y")])


def _in_slots(moves: DataFrame) -> DataFrame:
    slots = F.sequence(F.floor(F.col("start") / SLOT), F.floor(F.col("end") / SLOT))
    return moves.withColumn("slot", F.explode(slots))


def _in_cells(moves: DataFrame, limit: float) -> DataFrame:
    """Moves under every slot and cell in which another within ``limit`` can be met."""
    size = max(CELL, limit)
    low = F.greatest("start", F.col("slot") * SLOT) - F.col("start")
    high = F.least("end", (F.col("slot") + 1) * SLOT) - F.col("start")

    def cells(at: str, speed: str) -> Column:
        ends = [F.col(at) + F.col(speed) * frames for frames in (low, high)]
        return F.explode(F.sequence(F.floor((F.least(*ends) - limit / 2 - 1) / size),
                                    F.floor((F.greatest(*ends) + limit / 2 + 1) / size)))

    return _in_slots(moves).withColumn("column", cells("x", "dx")).withColumn("row", cells("y", "dy"))


def closest_moments(moves: DataFrame, limit: float) -> DataFrame:
    """Pairs of tracks that come within ``limit``, with their smallest ``distance`` and its first ``moment``."""
    placed = _in_cells(moves, limit)
    where = [*RUN, "slot", "column", "row"]
    a, b = (placed.select(*where, F.col("track_id").alias(f"track_{s}"), F.struct(*MOVE).alias(s)) for s in "ab")
    met = a.join(b, where).filter("track_a < track_b").withColumns({
        "low": F.greatest("a.start", "b.start"), "high": F.least("a.end", "b.end")}).filter("low <= high")

    def apart(axis: str) -> Column:
        at_a, at_b = (F.col(f"{s}.{axis}") + F.col(f"{s}.d{axis}") * (F.col("low") - F.col(f"{s}.start")) for s in "ab")
        return at_a - at_b

    met = met.select(*PAIR, "low", "high", apart("x").alias("x"), apart("y").alias("y"),
                     (F.col("a.dx") - F.col("b.dx")).alias("dx"), (F.col("a.dy") - F.col("b.dy")).alias("dy"))
    speed = F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")
    nearest = -(F.col("x") * F.col("dx") + F.col("y") * F.col("dy")) / speed
    # Two road users side by side differ in speed by rounding errors only; they are nearest from the start.
    frames = F.when(speed > 1e-18, F.greatest(F.lit(0.0), F.least(nearest, F.col("high") - F.col("low")))).otherwise(0.0)
    met = met.withColumn("frames", frames).withColumn("distance", F.hypot(
        F.col("x") + F.col("dx") * F.col("frames"), F.col("y") + F.col("dy") * F.col("frames")))
    # Rounded, so that of equal distances the first moment counts.
    best = F.min(F.struct(F.round("distance", 9).alias("distance"), (F.col("low") + F.col("frames")).alias("moment")))
    return met.filter(F.col("distance") <= limit).groupBy(*PAIR).agg(best.alias("best")).select(*PAIR, "best.*")


def near_misses(detections: DataFrame, limit: float = 20.0) -> DataFrame:
    """Pairs of tracks of one run whose centres come within ``limit`` pixels, also between frames.

    ``moment`` is the frame, with fraction, at which they are closest, and
    ``closing`` how much further apart they were ten frames before, or when
    both were first in view.
    """
    moves = track_moves(detections).checkpoint()  # read for pairs, first boxes and earlier places
    pairs = closest_moments(moves, float(limit))
    firsts = moves.filter("start = end")
    for s in "ab":
        pairs = pairs.join(firsts.select(*RUN, F.col("track_id").alias(f"track_{s}"), F.col("start").alias(f"first_{s}")),
                           [*RUN, f"track_{s}"])
    pairs = pairs.withColumn("before", F.greatest(F.col("moment") - LEAD, "first_a", "first_b"))
    both = pairs.select(*PAIR, "distance", "moment", "before", F.floor(F.col("before") / SLOT).alias("slot"),
                        F.explode(F.array("track_a", "track_b")).alias("track_id"))
    under_way = "before <= end AND (before > start OR before = start AND start = end)"
    places = both.join(_in_slots(moves), [*TRACK, "slot"]).filter(under_way).select(*PAIR, "distance", "moment", *[
        (F.col(c) + F.col(f"d{c}") * (F.col("before") - F.col("start"))).alias(c) for c in "xy"])
    # Of two places, the greatest less the least value is their distance along an axis.
    apart = F.hypot(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    found = places.groupBy(*PAIR, "distance", "moment").agg((apart - F.col("distance")).alias("closing"))
    return found.join(moves.groupBy(*RUN).agg(F.min("timestamp").alias("run_start")), RUN).select(
        "camera", "run_start", "track_a", "track_b", "moment", "distance", "closing")
