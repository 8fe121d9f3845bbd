"""Standalone streaming log fusion: watch a folder of recordings, track each file, append the report.

Runs until stopped, or with --once until the files present are done. A file is
one track and is read once, when it appears. A restart goes on after the last
finished file.

    python -m sigmatrack.streaming.log_job --logs /recordings \\
        --report /out/report --quarantine /out/quarantine --checkpoint /out/checkpoint
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ..sources.logs import read_sensor_log
from .jobs import AVAILABLE_NOW, await_all, start_log_fusion


def main(argv=None):
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--logs", required=True, help="folder in which complete log files appear")
    ap.add_argument("--report", required=True, help="folder of the CSV report")
    ap.add_argument("--quarantine", required=True, help="folder of the quarantine table")
    ap.add_argument("--checkpoint", required=True, help="checkpoint folder (shared file system)")
    ap.add_argument("--trigger", default="10 seconds", help="micro-batch interval")
    ap.add_argument("--max-files", type=int, default=1000, help="files in a micro-batch at most")
    ap.add_argument("--once", action="store_true", help="stop when the files present are done")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName("sigmatrack-log-fusion").getOrCreate()
    logs = read_sensor_log(spark, args.logs, streaming=True, maxFilesPerTrigger=args.max_files)
    trigger = AVAILABLE_NOW if args.once else {"processingTime": args.trigger}
    await_all(start_log_fusion(logs, args.report, args.quarantine, args.checkpoint, trigger=trigger))


if __name__ == "__main__":
    main()
