"""The place of each row in its group's order, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatrack.llm.common import written


def placed(rows: DataFrame, key: Sequence[str], order: Sequence[Column], keep: Sequence[Column | str]) -> DataFrame:
    """Columns ``key`` and ``keep`` of ``rows`` with ``place`` (1, 2, ... in each group) and ``part``.

    Rows are dealt out by ranges of key and order, so a group of any size is
    spread over many tasks; equal rows are spread too. ``part`` numbers the
    ranges in order, and ``at`` orders the rows within one. Keys must not be null.
    """
    spark = rows.sparkSession
    key = list(key)
    by = [*key, *order, "_tie"]
    ranges = rows.withColumn("_tie", F.monotonically_increasing_id())
    ranges = ranges.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *by).sortWithinPartitions(*by)
    # The high bits of these ids are the range's number, the low ones count its rows.
    laid = written(ranges.select(*key, *keep, F.monotonically_increasing_id().alias("at")), "places")
    laid = laid.withColumn("part", F.shiftright("at", 33))
    spans = laid.groupBy(*key, "part").agg(F.min("at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    place = (F.col("at") - F.col("_first") + F.col("_before") + 1).alias("place")
    return laid.join(spans, [*key, "part"]).select(*laid.columns, place)
