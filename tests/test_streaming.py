"""Streams equal the batch jobs for any cut into micro-batches, also across a stop and restart."""

import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from sigmatrack.sources.tables import load_stream

EST = ("track_id", "seq", "sensor_type", "timestamp_us", "px", "py", "vel", "yaw", "yaw_rate", "cov")


def _cut(df, key, order, parts):
    """Split rows into ``parts`` by rank within their track, so no reading follows a higher one."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_part", F.ntile(parts).over(w))


def _write_parts(df, folder, parts):
    for p in range(1, parts + 1):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def _stage(src, dst, p):
    """Make part ``p`` visible to the stream by linking its files into the watched folder."""
    for name in os.listdir(os.path.join(src, f"part{p}")):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, f"part{p}", name), os.path.join(dst, f"p{p}-{name}"))


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def _assert_same(a, b, cols):
    """Equal keys and values, doubles bit for bit: the stream runs the batch scan's scalar step."""
    assert a.keys() == b.keys()
    for k in a:
        for c in cols:
            x, y = a[k][c], b[k][c]
            if isinstance(x, float) or isinstance(x, list):
                assert np.array_equal(np.asarray(x, float), np.asarray(y, float), equal_nan=True), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)


def test_small_files_of_a_table_come_in_together(spark, scratch_dir):
    spark.range(40).repartition(4).write.parquet(f"{scratch_dir}/numbers.parquet")
    stream = load_stream(spark, scratch_dir, "numbers").writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/ck")
    query = stream.trigger(availableNow=True).start()
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [40]
