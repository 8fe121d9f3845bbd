"""Recorded sensor log files: one object per file, one reading per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)


def read_sensor_log(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Read log files as (path, line_no, value) rows.

    Lines end with LF only, so a trailing CR stays in the value; what follows a final
    LF is not a line. A large file is read by many tasks. With ``streaming`` new files
    are picked up as they land, once each (``maxFilesPerTrigger`` and friends go in
    ``options``), and each file, which must then be smaller than 2 GB, is read by one task.
    """
    reader = spark.readStream if streaming else spark.read
    for k, v in options.items():
        reader = reader.option(k, v)
    name = F.col("_metadata.file_path").alias("path")
    if streaming:
        files = reader.text(path, wholetext=True).where("value <> ''").select(name, F.col("value").alias("_text"))
        body = F.regexp_replace(F.col("_text"), r"\n\z", "")
        lines = files.select("path", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "value"))
        return lines.select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value")
    # Ids rise by one from line to line of a block, so a line's number follows from the sizes of the blocks before.
    block = F.col("_metadata.file_block_start").alias("_block")
    lines = reader.text(path, lineSep="\n").select(name, block, "value", F.monotonically_increasing_id().alias("_id"))
    blocks = lines.groupBy("path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("path").orderBy("_block"))
    blocks = blocks.select("path", "_block", (upto - F.col("_n") - F.col("_first") + 1).alias("_shift"))
    return lines.join(blocks, ["path", "_block"]).select("path", (F.col("_id") + F.col("_shift")).alias("line_no"), "value")


def log_lines(logs: DataFrame) -> DataFrame:
    """Log rows as keyed, ordered lines: ``track_key`` is the path, ``seq`` the line number."""
    return logs.select(
        F.col("path").alias("track_key"),
        F.col("line_no").alias("seq"),
        F.col("value"),
    )
