"""Jobs over the sensor topic dump and the recorded logs: decoding, parsing, validation, feed quality.

Every job takes the folder that holds the tables (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parse as P
from ..operators.validate import split_valid, validate_measurements, with_error
from ..session import run_dir
from ..sources.kafka import decode_payload, kafka_lines
from ..sources.logs import log_lines
from ..sources.tables import load, spread

PARSED_COLUMNS = ("track_key", "partition", "seq", "sensor_type", "timestamp_us", "raw_measurements", "ground_truth")


def topic_lines(spark: SparkSession, tables: str, keep=(), parsed: bool = True) -> DataFrame:
    """Lines of the sensor-data topic from the ``sensor_messages`` dump.

    Lines that will be ``parsed`` are first dealt out as the session's settings
    say (``sources.tables.spread``), since parsing is the costly part.
    """
    messages = load(spark, tables, "sensor_messages")
    return kafka_lines(spread(messages) if parsed else messages, keep=keep)


def decode_payload_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every message of both topics with key, value and topic as text."""
    return decode_payload(load(spark, tables, "sensor_messages"))


def read_kafka_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sensor-data messages as keyed, ordered text lines."""
    return topic_lines(spark, tables, parsed=False)


def with_sensor_type_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.with_sensor_type(topic_lines(spark, tables, parsed=False)).select("partition", "seq", "sensor_type")


def with_timestamp_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.with_timestamp(topic_lines(spark, tables)).select("partition", "seq", "timestamp_us")


def with_measurement_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.with_measurement(topic_lines(spark, tables)).select("partition", "seq", "measurement")


def with_ground_truth_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.with_ground_truth(topic_lines(spark, tables)).select("partition", "seq", "ground_truth")


def with_lidar_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.with_lidar(topic_lines(spark, tables)).select("partition", "seq", "lidar")


def with_radar_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.with_radar(topic_lines(spark, tables)).select("partition", "seq", "radar")


def parse_measurements_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every sensor-data line in the measurements schema, valid or not."""
    return P.parse_measurements(topic_lines(spark, tables)).select(*PARSED_COLUMNS)


def validated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed sensor-data lines with their error code (null when valid); the line is kept."""
    return validate_measurements(P.parse_measurements(topic_lines(spark, tables), keep_fields=True), on_error="flag")


def validate_measurements_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every line flagged with a single error code, all rows kept."""
    return validated_lines(spark, tables).select(*PARSED_COLUMNS, "error")


def quarantine(flagged: DataFrame, path: str, describe=("partition", "seq", "track_key")) -> DataFrame:
    """Write the invalid lines (``describe`` columns, the line, its error) to ``path``; return the valid rows."""
    valid, invalid = split_valid(flagged)
    invalid.select(*describe, "value", "error").write.mode("append").parquet(path)
    return valid


def quarantine_invalid_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines in the measurements schema; invalid ones go to a quarantine table."""
    path = run_dir(spark, "quarantine")
    valid = quarantine(validated_lines(spark, tables), path)
    return valid.select(*PARSED_COLUMNS)


def validate_measurements_strict_job(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows only if every line is valid; otherwise the job fails naming the first bad line."""
    lines = P.parse_measurements(topic_lines(spark, tables), keep_fields=True)
    return validate_measurements(lines, on_error="fail").select(*PARSED_COLUMNS)


def line_error_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid lines by error kind, for the topic and for the logs, with each kind's share."""
    kafka = topic_lines(spark, tables).select(F.lit("kafka").alias("source"), "value")
    logs = log_lines(spread(load(spark, tables, "sensor_logs"))).select(F.lit("logs").alias("source"), "value")
    coded = with_error(kafka.unionByName(logs)).select("source", F.coalesce("error", F.lit("valid")).alias("error"))
    counts = coded.groupBy("source", "error").agg(F.count(F.lit(1)).alias("lines"))
    totals = counts.groupBy("source").agg(F.sum("lines").alias("_total"))
    return counts.join(totals, "source").select(
        "source", "error", "lines", (F.col("lines") / F.col("_total")).alias("share")
    )


def retried_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sensor-data messages delivered more than once: equal key bytes and value bytes.

    Grouping is on the raw bytes, so case, white space and CR matter; the
    decoded text is only for display.
    """
    m = load(spark, tables, "sensor_messages").where(
        (F.col("topic") == F.lit("sensor-data")) & F.col("value").isNotNull()
    )
    # Few messages repeat: count by hash first, so that only those with a hash seen twice are grouped by their bytes.
    m = m.select("key", "value", "offset", F.xxhash64("key", "value").alias("hash"))
    seen = m.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    g = m.join(seen, "hash", "left_semi").groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("offset")).alias("offsets")
    )
    return g.where(F.col("copies") >= 2).select(
        F.make_valid_utf8(F.col("key").cast("string")).alias("track_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "copies",
        "offsets",
    )


def ingest_latency_percentiles_job(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Delivery delay per partition: broker receive time minus sensor time, in seconds.

    Exact message count and maximum; p50, p90 and p99 from Spark's
    approximate percentile (rank error about 1/accuracy of the partition's
    messages), which aggregates partially and never gathers a partition's
    latencies in one place.
    """
    lines = topic_lines(spark, tables, keep=("timestamp",))
    valid = validate_measurements(P.parse_measurements(lines, keep_fields=True), on_error="drop")
    latency = (F.unix_micros(F.col("timestamp")) - F.col("timestamp_us")) / F.lit(1e6)
    q = F.percentile_approx(latency, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    g = valid.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max(latency).alias("max_latency_s")
    )
    return g.select(
        "partition",
        "messages",
        F.get("_q", 0).alias("p50_s"),
        F.get("_q", 1).alias("p90_s"),
        F.get("_q", 2).alias("p99_s"),
        "max_latency_s",
    )


def read_sensor_log_job(spark: SparkSession, tables: str) -> DataFrame:
    """Log lines keyed by file path and ordered by line number, unchanged."""
    return log_lines(load(spark, tables, "sensor_logs"))


def file_print() -> list:
    """Aggregates that tell files apart by their lines (line_no, value): ``lines``, ``h1`` and ``h2``."""
    h1 = F.xxhash64("line_no", "value").cast("decimal(38,0)")
    h2 = F.xxhash64("value", "line_no").cast("decimal(38,0)")
    return [F.count("*").alias("lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")]


def duplicate_recordings(logs: DataFrame) -> DataFrame:
    """(path, group_path, lines) of log files that occur more than once: same line count and equal text at every line.

    Each file is reduced to a fingerprint: its line count and two sums of hashes
    over (line_no, value). Only the lines of files that share one are read again
    and compared, each file with the first path of its group, so different text
    is never taken for a copy.
    """
    logs = logs.select("path", "line_no", "value")
    prints = logs.groupBy("path").agg(*file_print())
    groups = prints.groupBy("lines", "h1", "h2").agg(F.min("path").alias("group_path"), F.count("*").alias("files"))
    alike = prints.join(groups.where("files > 1"), ["lines", "h1", "h2"]).select("path", "group_path", "lines")
    lines = logs.join(alike, "path")
    first = lines.where("path = group_path").select("group_path", "line_no", F.col("value").alias("expected"))
    same = lines.where("path <> group_path").join(first, ["group_path", "line_no"]).where("value = expected")
    same = same.groupBy("path", "group_path", "lines").agg(F.count("*").alias("same")).where("same = lines")
    both = F.explode(F.array("path", "group_path")).alias("path")
    return same.select(both, "group_path", "lines").distinct()


def duplicate_recordings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Log files uploaded more than once, each with the smallest path of its copies."""
    return duplicate_recordings(load(spark, tables, "sensor_logs"))
