"""The turn and shift that bring one sensor's positions onto another's.

The mean distance between paired positions is made as small as possible, which a few
wild pairs hardly sway. Each step is one pass over all pairs: a pair counts by the inverse of
its present distance, and with such weights the best turn and shift follow from sums. The
mean distance falls with every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

#: A step that brings less than this share of the mean distance, or than this many metres, is the last.
SHARE, METRES = 1e-4, 1e-5


def _turned(x: Column, y: Column, yaw: Column) -> tuple[Column, Column]:
    return F.cos(yaw) * x - F.sin(yaw) * y, F.sin(yaw) * x + F.cos(yaw) * y


def align(pairs: DataFrame, key: str, limit: float = 0.2) -> DataFrame:
    """(key, n_pairs, raw_gap, yaw, dx, dy, gap) for each ``key`` of ``pairs`` (ax, ay, bx, by).

    Turning b by ``yaw`` about the origin, counter-clockwise, and adding (dx, dy) leaves it ``gap``
    from a on average, ``raw_gap`` without. ``yaw`` stays within ``limit`` of zero. The search starts
    from both limits and the middle, and the best of the three counts. ``pairs`` is read
    once for each step, so store it if it is costly to make.
    """
    spark, folder = pairs.sparkSession, run_dir(pairs.sparkSession, "alignment")
    a, b = (F.col("ax"), F.col("ay")), (F.col("bx"), F.col("by"))
    means = pairs.groupBy(key).agg(
        F.count("*").alias("n_pairs"), F.avg(F.hypot(a[0] - b[0], a[1] - b[1])).alias("raw_gap"), *[F.avg(c).alias(c) for c in ("ax", "ay", "bx", "by")]
    )
    starts = means.withColumn("yaw", F.explode(F.array(*[F.lit(float(y)) for y in (-limit, 0.0, limit)]))).withColumn("start", F.col("yaw"))
    mx, my = _turned(*b, F.col("yaw"))
    state = starts.select(key, "n_pairs", "raw_gap", "start", "yaw", (a[0] - mx).alias("dx"), (a[1] - my).alias("dy"), F.lit(float("inf")).alias("before"))

    bx, by = _turned(*b, F.col("yaw"))
    off = F.hypot(a[0] - bx - F.col("dx"), a[1] - by - F.col("dy"))
    w = F.col("w")
    sums = {"w": w, "wax": w * a[0], "way": w * a[1], "wbx": w * b[0], "wby": w * b[1]}
    sums |= {"along": w * (a[0] * b[0] + a[1] * b[1]), "across": w * (b[0] * a[1] - b[1] * a[0])}
    own = [key, "n_pairs", "raw_gap", "start", "yaw", "dx", "dy", "before"]
    step = 0
    while True:
        near = pairs.join(state, key).withColumn("off", off).withColumn("w", 1 / F.greatest("off", F.lit(1e-6)))
        found = near.groupBy(*own).agg(F.avg("off").alias("gap"), *[F.sum(c).alias(f"s_{n}") for n, c in sums.items()])
        found.write.parquet(f"{folder}/{step}")
        found = spark.read.schema(found.schema).parquet(f"{folder}/{step}")
        gained = F.nanvl(F.col("before") - F.col("gap"), F.lit(0.0))
        if found.where(gained > F.greatest(F.col("gap") * SHARE, F.lit(METRES))).isEmpty():
            break
        s = {n: F.col(f"s_{n}") for n in sums}
        across = s["across"] - (s["wbx"] * s["way"] - s["wby"] * s["wax"]) / s["w"]
        along = s["along"] - (s["wbx"] * s["wax"] + s["wby"] * s["way"]) / s["w"]
        turn = F.least(F.greatest(F.atan2(across, along), F.lit(-limit)), F.lit(limit))
        state = found.withColumn("yaw", turn)
        mx, my = _turned(s["wbx"] / s["w"], s["wby"] / s["w"], F.col("yaw"))
        state = state.select(key, "n_pairs", "raw_gap", "start", "yaw", (s["wax"] / s["w"] - mx).alias("dx"), (s["way"] / s["w"] - my).alias("dy"), F.col("gap").alias("before"))
        step += 1
    best = F.min_by(F.struct("yaw", "dx", "dy", "gap"), F.struct("gap", "start")).alias("best")
    return found.groupBy(key, "n_pairs", "raw_gap").agg(best).select(key, "n_pairs", "raw_gap", "best.*")
