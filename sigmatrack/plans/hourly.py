"""The sensor topic tracked in scheduled hourly runs.

Each run reads one hour of messages and the state table that the run before it
left, and writes the next state table, its part of the report and its invalid
messages. A run that fails midway leaves the table as it was; a finished run
that is repeated changes nothing. Delayed messages can spoil a track's state; it then
starts anew, as in the replay of the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tracking as TR
from ..session import run_dir
from ..sources.kafka import SENSOR_TOPIC, kafka_lines
from ..sources.report import read_report, write_report
from ..sources.state_table import finished_runs, new_run, read_states
from ..sources.tables import load
from .fusion import KAFKA_REPORT_SCHEMA, TRACK_INPUT, flagged_lines, report_columns
from .ingest import quarantine

HOUR_US = 3_600_000_000
STATE = ("timestamp_us", "x", "cov")


def run_hour(messages: DataFrame, hour: int, table: str) -> None:
    """Apply the messages of one clock hour (hours since 1970, UTC) to the state table in ``table``."""
    spark = messages.sparkSession
    if hour in finished_runs(spark, table):
        return
    folder = new_run(table, hour)
    start = F.timestamp_micros(F.lit(hour * HOUR_US))
    end = F.timestamp_micros(F.lit((hour + 1) * HOUR_US))
    own = messages.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    flagged = flagged_lines(kafka_lines(own)).withColumnRenamed("seq", "offset")
    valid = quarantine(flagged, f"{folder}/quarantine", describe=("partition", "offset", "track_key"))
    saved = read_states(spark, table)
    order = ("offset", "partition")
    est = TR.track(
        valid.select("track_key", *order, *TRACK_INPUT), "track_key", order,
        initial_states=None if saved is None else saved.select("track_key", *STATE), restart=True,
    )
    est.write.parquet(f"{folder}/estimates")
    est = spark.read.parquet(f"{folder}/estimates")
    write_report(est.select(*report_columns(["track_key", "partition", "offset"])), f"{folder}/report")
    counts = est.groupBy("track_key").agg(F.count("*").alias("readings"))
    last = TR.final_states(est, "track_key", order).select(F.col("track_key").alias("of"), *STATE)
    new = counts.join(last, F.col("track_key").eqNullSafe(F.col("of"))).drop("of")
    new = new.withColumns({"runs": F.lit(1).cast("bigint"), "run": F.lit(hour)})
    if saved is not None:
        new = new.unionByName(saved.withColumn("run", F.lit(hour - 1)))
    newest = F.max_by(F.struct(*STATE), "run").alias("s")
    merged = new.groupBy("track_key").agg(F.sum("readings").alias("readings"), F.sum("runs").alias("runs"), newest)
    merged.select("track_key", "readings", "runs", "s.*").write.parquet(f"{folder}/states")


def run_hours(messages: DataFrame, table: str) -> DataFrame | None:
    """Run every hour that has messages, oldest first, and return the state table (None without messages)."""
    hour = F.floor(F.unix_micros("timestamp") / HOUR_US).alias("hour")
    hours = messages.where(F.col("topic") == SENSOR_TOPIC).select(hour).distinct()
    for row in hours.orderBy("hour").collect():
        run_hour(messages, row["hour"], table)
    return read_states(messages.sparkSession, table)


def hourly_report(spark: SparkSession, table: str) -> DataFrame:
    """The report rows of all finished runs."""
    return read_report(spark, [f"{run}/report" for run in finished_runs(spark, table).values()], KAFKA_REPORT_SCHEMA)


def hourly_topic_runs_job(spark: SparkSession, tables: str) -> DataFrame:
    """Saved state of every message key after all hourly runs, with its readings and the runs that had any."""
    states = run_hours(load(spark, tables, "sensor_messages"), run_dir(spark, "hourly_states"))
    if states is None:
        schema = "track_key string, readings bigint, runs bigint, timestamp_us bigint, x array<double>, cov array<double>"
        return spark.createDataFrame([], schema)
    return states
