"""How the sensors of each rig are mounted: the filter takes lidar and radar to share one frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.alignment import align
from ..operators.report import to_cartesian
from ..session import run_dir
from ..sources.logs import log_lines
from ..sources.tables import load, spread
from .fusion import flagged_lines
from .ingest import duplicate_recordings


def simultaneous_positions(logs: DataFrame) -> DataFrame:
    """(rig, ax, ay, bx, by): every lidar position with every radar position of the same file and sensor time.

    A file's rig is the first folder of its path whose name begins with 'rig-'; other files are
    left out. Of recordings with equal lines, one counts.
    """
    copies = duplicate_recordings(logs).where("path <> group_path").select("path")
    lines = flagged_lines(log_lines(logs)).where("error is null").withColumnRenamed("track_key", "path").join(copies, "path", "left_anti")
    rig = F.regexp_extract("path", "(?:^|/)(rig-[^/]*)/", 1).alias("rig")
    seen = to_cartesian(lines).select("path", "timestamp_us", "sensor_type", rig, "p1", "p2").where("rig <> ''")
    lidar = seen.where("sensor_type = 'L'").select("path", "timestamp_us", "rig", F.col("p1").alias("ax"), F.col("p2").alias("ay"))
    radar = seen.where("sensor_type = 'R'").select("path", "timestamp_us", F.col("p1").alias("bx"), F.col("p2").alias("by"))
    return lidar.join(radar, ["path", "timestamp_us"]).select("rig", "ax", "ay", "bx", "by")


def lidar_radar_alignment_job(spark: SparkSession, tables: str) -> DataFrame:
    """The turn and shift that bring each rig's radar positions onto its lidar positions."""
    path = run_dir(spark, "simultaneous-positions")
    simultaneous_positions(spread(load(spark, tables, "sensor_logs"))).write.parquet(path)
    return align(spark.read.parquet(path), "rig")
