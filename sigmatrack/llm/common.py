"""What the text operators share: written intermediate tables and rows out of Arrow batches."""

from __future__ import annotations

import contextlib
import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sigmatrack.session import run_dir

#: Rows turned into Python objects at a time, so that a batch of long texts is not copied whole.
ROWS_AT_ONCE = 256
#: Rows that Spark sends to a Python worker at a time. Texts are long, and every running task holds a batch on both sides.
ROWS_A_BATCH = 1_000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside send at most ``ROWS_A_BATCH`` rows at a time to Python; a smaller setting stays."""
    before = spark.conf.get(_BATCH)
    if not 0 < int(before) <= ROWS_A_BATCH:
        spark.conf.set(_BATCH, ROWS_A_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_BATCH, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    The written table cuts the lineage: later jobs read finished files that
    every executor sees, so losing an executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give free memory back to the system: a Python worker outlives its tasks and would keep it from the stages after."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError):
        pass  # not glibc


def byte_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """(keys, UTF-8 texts) in small slices from batches of (key, text); a null text is empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            texts = part.column(1).cast(pa.binary()).to_pylist()
            yield part.column(0).to_pylist(), [t or b"" for t in texts]
        del batch
    release_memory()


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """As ``byte_rows``, with texts as strings."""
    for keys, texts in byte_rows(batches):
        yield keys, [t.decode("utf-8", "replace") for t in texts]
