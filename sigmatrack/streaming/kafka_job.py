"""Standalone streaming topic fusion: subscribe, parse, validate, track, append the report.

Runs until stopped. The report (headerless CSV, keys then the nine report
columns) and the quarantine table are appended with checkpoints, so a restart
continues every track's state with no message lost or applied twice.

    python -m sigmatrack.streaming.kafka_job --servers broker:9092 \\
        --report /out/report --quarantine /out/quarantine --checkpoint /out/checkpoint
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ..sources.kafka import MAX_OFFSETS, SENSOR_TOPIC, read_kafka
from .jobs import await_all, start_kafka_fusion


def main(argv=None):
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    ap.add_argument("--topic", default=SENSOR_TOPIC)
    ap.add_argument("--report", required=True, help="folder of the CSV report")
    ap.add_argument("--quarantine", required=True, help="folder of the quarantine table")
    ap.add_argument("--checkpoint", required=True, help="checkpoint folder (shared file system)")
    ap.add_argument("--trigger", default="10 seconds", help="micro-batch interval")
    ap.add_argument("--max-offsets", type=int, default=MAX_OFFSETS, help="messages in a micro-batch at most")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName("sigmatrack-kafka-fusion").getOrCreate()
    messages = read_kafka(spark, args.servers, args.topic, maxOffsetsPerTrigger=args.max_offsets)
    queries = start_kafka_fusion(
        messages,
        args.report,
        args.quarantine,
        args.checkpoint,
        trigger={"processingTime": args.trigger},
        topic=args.topic,
    )
    await_all(queries)


if __name__ == "__main__":
    main()
