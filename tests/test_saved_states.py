"""State tables that runs resume from, hourly runs of the topic, and what the replays quarantine."""

import math

from pyspark.sql import functions as F

from folders import tables
from sigmatrack.operators.parse import parse_measurements
from sigmatrack.plans import hourly
from sigmatrack.plans import tracking as jobs
from sigmatrack.sources.logs import read_sensor_log

SMALL, ODD = tables("sf0.001"), tables("odd")
EMPTY = "track_id bigint, seq bigint, timestamp_us bigint, x array<double>, cov array<double>, saved_at timestamp"


def test_unpacked_state_values(spark):
    saved = {(r["track_id"], r["saved_at"]): r["x"] for r in spark.read.parquet(f"{ODD}/track_states.parquet").collect()}
    rows = jobs.unpack_state_job(spark, ODD).collect()
    assert len(rows) == len(saved)
    for r in rows:
        x = saved[(r["track_id"], r["saved_at"])]
        assert repr([r["px"], r["py"], r["vel"], r["yaw"], r["yaw_rate"]]) == repr([*x, *[None] * 5][:5])


def test_log_files_as_a_stream(spark, scratch_dir, tmp_path):
    (tmp_path / "one.txt").write_text("L 1\nR 2\r\n\n")
    (tmp_path / "two.txt").write_text("L 3")
    stream = read_sensor_log(spark, str(tmp_path), streaming=True, maxFilesPerTrigger=1)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/c").trigger(availableNow=True)
    query.start(f"{scratch_dir}/o").awaitTermination()
    key = lambda rows: sorted(map(tuple, rows))
    assert key(spark.read.parquet(f"{scratch_dir}/o").collect()) == key(read_sensor_log(spark, str(tmp_path)).collect())
    assert spark.read.parquet(f"{scratch_dir}/o").count() == 4


def test_a_message_from_long_ago_does_not_stop_the_hourly_runs(spark, scratch_dir):
    # Made-up messages of two hours: the first of the second hour carries a sensor time decades back.
    start = 1_772_474_000_000_000
    times = [start, start + 50_000, start + 100_000, 17_724_740, 17_774_740]
    rows = [(b"k", f"R\t44.1\t-1.01{i}\t0.85\t{t}".encode(), "sensor-data", 0, i, 3600 * (i // 3), 0) for i, t in enumerate(times)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp bigint, timestampType int")
    (got,) = hourly.run_hours(messages.withColumn("timestamp", F.timestamp_seconds("timestamp")), f"{scratch_dir}/hourly").collect()
    assert (got["readings"], got["runs"], got["timestamp_us"]) == (5, 2, times[-1])
    assert abs(got["x"][0] - 44.1 * math.cos(1.014)) < 1
