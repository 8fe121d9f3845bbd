"""Report projections: measured position, state columns and the nine-column report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scan import ESTIMATE_NAMES


def cartesian_cols(sensor_type="sensor_type", raw="raw_measurements") -> tuple[Column, Column]:
    """Measured position: lidar (px, py) as given, radar (rho cos phi, rho sin phi)."""
    t = F.col(sensor_type) if isinstance(sensor_type, str) else sensor_type
    m = F.col(raw) if isinstance(raw, str) else raw
    radar = t == F.lit("R")
    p1 = F.when(radar, F.get(m, 0) * F.cos(F.get(m, 1))).otherwise(F.get(m, 0))
    p2 = F.when(radar, F.get(m, 0) * F.sin(F.get(m, 1))).otherwise(F.get(m, 1))
    return p1, p2


def to_cartesian(df: DataFrame, sensor_type="sensor_type", raw="raw_measurements") -> DataFrame:
    """Add ``p1, p2``, the measured position in metres; range rate is ignored."""
    p1, p2 = cartesian_cols(sensor_type, raw)
    return df.withColumn("p1", p1).withColumn("p2", p2)


def unpack_state(df: DataFrame, x="x") -> DataFrame:
    """State vector to ``px, py, vel, yaw, yaw_rate`` columns, unchanged (yaw not wrapped)."""
    vec = F.col(x)
    for i, name in enumerate(ESTIMATE_NAMES):
        df = df.withColumn(name, F.get(vec, i))
    return df


def track_report(estimates: DataFrame, keys=("track_id", "seq")) -> DataFrame:
    """Flatten estimates into key columns then the nine report columns.

    Estimate ``px, py, vel, yaw, yaw_rate``, measured position ``p1, p2``
    and true position ``px_gt, py_gt`` (null when there is no ground truth).
    True velocity, time and tag are dropped.
    """
    p1, p2 = cartesian_cols()
    return estimates.select(
        *[F.col(k) for k in keys],
        *[F.col(c) for c in ESTIMATE_NAMES],
        p1.alias("p1"),
        p2.alias("p2"),
        F.col("ground_truth.px").alias("px_gt"),
        F.col("ground_truth.py").alias("py_gt"),
    )
