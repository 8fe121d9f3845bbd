"""The sensor topic.

``read_kafka`` subscribes to a topic with Spark's Kafka source; it needs the
``spark-sql-kafka`` connector on the classpath. ``kafka_lines`` and
``decode_payload`` work on any DataFrame with the Kafka source schema
(``key, value, topic, partition, offset, timestamp, timestampType``), such as
a stream from ``read_kafka`` or a Parquet dump of a topic, batch or stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import decode_utf8

SENSOR_TOPIC = "sensor-data"
#: Messages in a micro-batch unless the caller says otherwise; they bound what one hot key can bring at once.
MAX_OFFSETS = 1_000_000

KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def source_options(servers: str, topic: str, starting_offsets: str, fail_on_data_loss: bool, **options) -> dict[str, str]:
    """Options of Spark's Kafka source."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
        "maxOffsetsPerTrigger": str(MAX_OFFSETS),
        **{k: str(v) for k, v in options.items()},
    }


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = SENSOR_TOPIC,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    **options,
) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offsets, tolerating deleted offsets.

    Extra ``options`` go to the Kafka source, e.g. ``maxOffsetsPerTrigger`` to
    set the size of each micro-batch.
    """
    chosen = source_options(servers, topic, starting_offsets, fail_on_data_loss, **options)
    return spark.readStream.format("kafka").options(**chosen).load()


def decode_payload(messages: DataFrame) -> DataFrame:
    """Key, value and topic as text; topic, partition and offset passed through.

    Invalid UTF-8 sequences become U+FFFD; nulls stay null; nothing is trimmed.
    """
    return messages.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition"),
        F.col("offset"),
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def kafka_lines(messages: DataFrame, topic: str = SENSOR_TOPIC, keep=()) -> DataFrame:
    """Messages of ``topic`` as keyed, ordered text lines.

    ``track_key`` is the decoded key (null keys form one track), ``partition``
    and ``seq`` (the offset) order a track, ``value`` is the decoded line.
    ``keep`` names further source columns to carry, e.g. ``timestamp``.
    """
    return messages.where(F.col("topic") == F.lit(topic)).select(
        decode_utf8("key").alias("track_key"),
        F.col("partition"),
        F.col("offset").alias("seq"),
        decode_utf8("value").alias("value"),
        *[F.col(c) for c in keep],
    )
