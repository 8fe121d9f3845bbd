"""Parquet tables kept side by side in one folder, as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Bytes of the files that a stream takes in together unless the caller says otherwise. It bounds what one hot key can bring at once.
BATCH_BYTES = 64 * 1024 * 1024
SPREAD_SETTING = "spark.sigmatrack.inputPartitions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def load_stream(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files (schema taken from the files).

    A table stored as a folder streams its files; a table stored as one file
    streams that file from its folder (a file source watches folders). Small files come in
    together, so that the number of micro-batches follows the data and not how it was written.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    for k, v in (options or {"maxBytesPerTrigger": BATCH_BYTES}).items():
        reader = reader.option(k, v)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", base).parquet(parent)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows out over ``partitions`` tasks before costly work such as parsing.

    This costs a shuffle and helps only tables with fewer row groups than the
    cluster has cores. The default is the session's setting
    ``spark.sigmatrack.inputPartitions``; without one the rows stay where they are.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SPREAD_SETTING, "0"))
    return df.repartition(partitions) if partitions else df
