"""Which objects came close to each other: a spatial join on grid cells.

The plane is cut into square cells as wide as the distance in question, so two
positions that are near lie in the same cell or in neighbouring ones. Each pair is
looked for once: every position is compared with those of its own cell and of
four of its eight neighbours. Cells that hold many positions are cut further into
numbered shares, and each share of one side meets each share of the other, so
that a crowd is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions of a cell and time that one task compares with another share.
SHARE = 1000
#: The cell itself and four neighbours; the other four look from their side.
AHEAD = ((0, 0), (1, -1), (1, 0), (1, 1), (0, 1))


def near_pairs(positions: DataFrame, within: float, track: str = "track_id", time: str = "time_us") -> DataFrame:
    """(track_a, track_b, time, distance) of all pairs of tracks that are ``within`` metres at the same ``time``.

    ``positions`` has one row for each track and time, with px and py in metres.
    """
    # Positions further out than cells can be numbered share the outermost ones.
    clipped = lambda c: F.least(F.greatest(F.col(c) / within, F.lit(-1e15)), F.lit(1e15))
    cell = [F.floor(clipped(c)).alias(f"c{c[1]}") for c in ("px", "py")]
    rows = positions.select(F.col(track).alias("t"), F.col(time).alias("at"), "px", "py", *cell)
    crowds = rows.groupBy("at", "cx", "cy").agg(F.count("*").alias("n")).where(F.col("n") > SHARE)
    crowds = crowds.select("at", "cx", "cy", F.ceil(F.col("n") / SHARE).alias("shares"))
    # Each position lies in one share of its cell, by its track.
    rows = rows.join(crowds, ["at", "cx", "cy"], "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    rows = rows.withColumn("share", F.pmod(F.xxhash64("t"), "shares"))
    there = rows.select(*[F.col(c).alias(f"b_{c}") for c in ("t", "px", "py")], "at", "cx", "cy", "share")
    steps = F.array(*[F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x, y in AHEAD])
    here = rows.select("t", "px", "py", "at", F.col("cx").alias("x"), F.col("cy").alias("y"), F.explode(steps).alias("step"))
    here = here.select("t", "px", "py", "at", (F.col("x") + F.col("step.dx")).alias("cx"), (F.col("y") + F.col("step.dy")).alias("cy"),
                       (F.col("step.dx") == 0).alias("level"), (F.col("step.dy") == 0).alias("flat"))
    here = here.join(crowds.withColumnRenamed("shares", "others"), ["at", "cx", "cy"], "left")
    here = here.withColumn("share", F.explode(F.sequence(F.lit(0), F.coalesce("others", F.lit(1)) - 1)))
    far = F.sqrt(F.pow(F.col("px") - F.col("b_px"), 2) + F.pow(F.col("py") - F.col("b_py"), 2))
    own_cell = F.col("level") & F.col("flat")
    pairs = here.join(there, ["at", "cx", "cy", "share"]).where(F.when(own_cell, F.col("t") < F.col("b_t")).otherwise(F.col("t") != F.col("b_t")))
    pairs = pairs.withColumn("distance", far).where(F.col("distance") <= within)
    return pairs.select(F.least("t", "b_t").alias("track_a"), F.greatest("t", "b_t").alias("track_b"), F.col("at").alias(time), "distance")


def meetings(positions: DataFrame, within: float = 10.0) -> DataFrame:
    """One row for each pair of tracks that were ever ``within`` metres: how often, when first and last, how close and when."""
    near = near_pairs(positions, within)
    return near.groupBy("track_a", "track_b").agg(
        F.count("*").alias("seconds"),
        F.min("time_us").alias("first_time_us"),
        F.max("time_us").alias("last_time_us"),
        F.min("distance").alias("min_distance"),
        F.min_by("time_us", F.struct("distance", "time_us")).alias("closest_time_us"),
    )
