"""Whole trajectories: smoothed by later readings, and put on one clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tracking as TR
from ..operators.meetings import meetings
from ..operators.report import unpack_state
from ..operators.scan import ESTIMATE_NAMES
from ..operators.smoothing import smoothed_tracks
from ..session import run_dir
from .tracking import readings


def positions_on_clock(measurements: DataFrame, key=("track_id",), order_by=("seq",), period_us: int = 1_000_000) -> DataFrame:
    """Where each track was at every full period in which it was seen.

    A track has a row for time T if it has a reading after the full period before T
    and not after T. The latest of them (the last in order, if several share
    its time) is moved on to T. Returns the key, the order columns of that reading, ``time_us`` and the state.
    """
    key, order_by = list(key), list(order_by)
    est = TR.track(measurements, key, order_by)
    at = (F.col("timestamp_us") + F.pmod(-F.col("timestamp_us"), F.lit(period_us))).alias("time_us")
    state = F.struct(*order_by, "timestamp_us", F.array(*ESTIMATE_NAMES).alias("x"), "cov")
    # Combined before the shuffle: about one row is left of each track and period.
    latest = est.groupBy(*key, at).agg(F.max_by(state, F.struct("timestamp_us", *order_by)).alias("s"))
    states = latest.select(*key, "time_us", "s.*").withColumn("ahead_s", (F.col("time_us") - F.col("timestamp_us")) / F.lit(1e6))
    moved = unpack_state(TR.predict_tracks(states, dt="ahead_s", key=key))
    return moved.select(*key, "time_us", *order_by, *ESTIMATE_NAMES)


def smoothed_tracks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every object's best trajectory, each state corrected by the readings after it."""
    return smoothed_tracks(readings(spark, tables)).select("track_id", "seq", "timestamp_us", *ESTIMATE_NAMES)


def positions_each_second_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where every object was at each full second in which it was seen."""
    return positions_on_clock(readings(spark, tables))


def objects_that_met_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of objects that came within 10 m of each other, when and how close."""
    path = run_dir(spark, "positions")  # written once, as the join reads them several times
    positions_on_clock(readings(spark, tables)).select("track_id", "time_us", "px", "py").write.parquet(path)
    return meetings(spark.read.parquet(path), within=10.0)
