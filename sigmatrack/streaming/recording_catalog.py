"""A standing job over a folder of recordings: track each new one and keep a catalogue of them all.

Every micro-batch writes its report, its invalid lines and its rows of the
catalogue into a folder of its own (see ``sources.state_table``), and counts once
all are complete. A batch that is cut off and repeated therefore leaves nothing
twice. Earlier rows are never rewritten: which recordings are copies of each other is
found when the catalogue is read, so it does not depend on the order of arrival.

    python -m sigmatrack.streaming.recording_catalog --logs /recordings --catalog /out/catalog
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.fusion import LOG_REPORT_SCHEMA, flagged_lines, log_report
from ..plans.ingest import file_print, quarantine
from ..session import run_dir
from ..sources.logs import log_lines, read_sensor_log
from ..sources.report import read_report, write_report
from ..sources.state_table import finished_runs, new_run
from ..sources.tables import load_stream
from .jobs import AVAILABLE_NOW, await_all

ENTRY_SCHEMA = (
    "path string, lines bigint, h1 decimal(38,0), h2 decimal(38,0), n_lidar bigint, n_radar bigint, n_invalid bigint, "
    "first_ts_us bigint, last_ts_us bigint, n_truth bigint, rmse_pos double"
)


def _finite(*columns: str):
    # NaN is above infinity here.
    return F.greatest(*[F.abs(F.col(c)) for c in columns]) < float("inf")


def catalog_recordings(logs: DataFrame, folder: str) -> None:
    """Track whole recordings (path, line_no, value) and write their report, invalid lines and catalogue rows to ``folder``."""
    flagged = flagged_lines(log_lines(logs)).withColumnsRenamed({"track_key": "path", "seq": "line_no"})
    quarantine(flagged, f"{folder}/quarantine", describe=("path", "line_no"))
    write_report(log_report(flagged), f"{folder}/report")
    report = read_report(logs.sparkSession, f"{folder}/report", LOG_REPORT_SCHEMA)
    far = F.pow(F.col("px") - F.col("px_gt"), 2) + F.pow(F.col("py") - F.col("py_gt"), 2)
    known = report.where("px_gt is not null and py_gt is not null").where(_finite("px_gt", "py_gt"))
    known = known.groupBy("path").agg(F.count("*").alias("n_truth"), F.sqrt(F.avg(far)).alias("rmse_pos"))
    valid = F.col("error").isNull()
    entries = flagged.groupBy("path").agg(
        *file_print(),
        F.count(F.when(valid & (F.col("sensor_type") == "L"), 1)).alias("n_lidar"),
        F.count(F.when(valid & (F.col("sensor_type") == "R"), 1)).alias("n_radar"),
        F.count("error").alias("n_invalid"),
        F.min(F.when(valid, F.col("timestamp_us"))).alias("first_ts_us"),
        F.max(F.when(valid, F.col("timestamp_us"))).alias("last_ts_us"),
    )
    # Written last: the batch counts from here on.
    entries.join(known, "path", "left").fillna(0, ["n_truth"]).write.parquet(f"{folder}/states")


def start_recording_catalog(logs: DataFrame, catalog: str, trigger=None):
    """Start the job on a stream of recordings, each of which arrives whole. ``catalog`` holds all that it writes, its checkpoint too."""
    begun = []

    def take(batch: DataFrame, number: int) -> None:
        # Only the first batch after a start can be one that was finished before.
        if begun or number not in finished_runs(batch.sparkSession, catalog):
            catalog_recordings(batch, new_run(catalog, number))
        begun.append(True)

    stream = logs.select("path", "line_no", "value").writeStream.foreachBatch(take)
    return stream.option("checkpointLocation", f"{catalog}/checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start()


def read_catalog(spark: SparkSession, catalog: str) -> DataFrame:
    """One row for each recording, with ``copy_of``: the smallest path that holds the same lines, null on that path itself."""
    runs = finished_runs(spark, catalog).values()
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(*[f"{run}/states" for run in runs]) if runs else spark.createDataFrame([], ENTRY_SCHEMA)
    same = ["lines", "h1", "h2"]
    first = entries.groupBy(*same).agg(F.min("path").alias("copy_of"), F.count("*").alias("files")).where("files > 1")
    rows = entries.join(first.drop("files"), same, "left").drop("h1", "h2")
    columns = [c for c in entries.columns if c not in ("h1", "h2")]
    return rows.select(*columns, F.when(F.col("copy_of") != F.col("path"), F.col("copy_of")).alias("copy_of"))


def catalog_report(spark: SparkSession, catalog: str) -> DataFrame:
    """The report rows of all recordings taken in so far."""
    return read_report(spark, [f"{run}/report" for run in finished_runs(spark, catalog).values()], LOG_REPORT_SCHEMA)


def recording_catalog_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue after all recordings of the table have arrived."""
    catalog = run_dir(spark, "recording_catalog")
    # A recording may lie in several files of the table, and has to arrive whole.
    logs = load_stream(spark, tables, "sensor_logs", maxFilesPerTrigger=2**31 - 1)
    await_all([start_recording_catalog(logs, catalog)])
    return read_catalog(spark, catalog)


def main(argv=None):
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--logs", required=True, help="folder in which complete log files appear")
    ap.add_argument("--catalog", required=True, help="folder of the catalogue, reports, invalid lines and checkpoint (shared file system)")
    ap.add_argument("--trigger", default="10 seconds", help="micro-batch interval")
    ap.add_argument("--max-files", type=int, default=1000, help="files in a micro-batch at most")
    ap.add_argument("--once", action="store_true", help="stop when the files present are done")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("sigmatrack-recording-catalog").getOrCreate()
    logs = read_sensor_log(spark, args.logs, streaming=True, maxFilesPerTrigger=args.max_files)
    await_all([start_recording_catalog(logs, args.catalog, AVAILABLE_NOW if args.once else {"processingTime": args.trigger})])


if __name__ == "__main__":
    main()
