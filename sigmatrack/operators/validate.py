"""Validation of sensor lines.

Each line gets one error code, the first that applies, or null when valid:

==================  ===========================================================
``empty``           the line is null or zero-length
``unknown_sensor``  the first character is not 'L' or 'R' (case-sensitive)
``too_few_fields``  fewer than n + 2 tab-separated fields (n = 2 lidar, 3 radar)
``bad_value``       a measured field 1..n is not a number
``bad_timestamp``   field n + 1 is not an integer
``not_finite``      a measured value is NaN or infinite
==================  ===========================================================

Ground-truth fields never make a line invalid; extra fields, trailing white
space and word tags such as ``RADAR`` are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse as P
from .parse import PREFIX, drop_line_fields, line_fields

ERROR_CODES = ("empty", "unknown_sensor", "too_few_fields", "bad_value", "bad_timestamp", "not_finite")


def _not_finite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def _error_from_fields(value) -> Column:
    v = P.col_of(value)
    t, n, nf = F.col(PREFIX + "t"), F.col(PREFIX + "n"), F.col(PREFIX + "nf")
    a, b, c = (F.col(f"{PREFIX}v{i}") for i in (1, 2, 3))
    lidar = t == F.lit("L")
    bad_value = a.isNull() | b.isNull() | (~lidar & c.isNull())
    not_finite = _not_finite(a) | _not_finite(b) | (~lidar & _not_finite(c))
    return (
        F.when(v.isNull() | (F.length(v) == 0), F.lit("empty"))
        .when(~t.isin("L", "R"), F.lit("unknown_sensor"))
        .when(nf < n + F.lit(2), F.lit("too_few_fields"))
        .when(bad_value, F.lit("bad_value"))
        .when(F.col(PREFIX + "ts").isNull(), F.lit("bad_timestamp"))
        .when(not_finite, F.lit("not_finite"))
    )


def with_error(df: DataFrame, value="value") -> DataFrame:
    """Add ``error``: the line's error code, or null when it is valid."""
    had_fields = (PREFIX + "t") in df.columns
    out = line_fields(df, value).withColumn("error", _error_from_fields(value))
    return out if had_fields else drop_line_fields(out)


def validate_measurements(
    df: DataFrame, on_error: str = "fail", value="value", describe: tuple = ("partition", "seq")
) -> DataFrame:
    """Check every line and act on invalid ones.

    * ``flag``: keep every row and add an ``error`` column;
    * ``drop``: keep valid rows only;
    * ``fail``: keep valid rows, and fail the job at the first invalid line
      with an error naming its ``describe`` columns and error code. The check
      sits in a filter, so pruning unused columns cannot remove it.
    """
    flagged = with_error(df, value)
    if on_error == "flag":
        return flagged
    if on_error == "drop":
        return flagged.where(F.col("error").isNull()).drop("error")
    if on_error == "fail":
        parts = [F.lit("invalid sensor line:")]
        for c in describe:
            parts += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))]
        parts += [F.lit(" error="), F.col("error")]
        check = F.when(F.col("error").isNull(), F.lit(True)).otherwise(F.raise_error(F.concat(*parts)))
        return flagged.where(check).drop("error")
    raise ValueError(f"on_error must be 'flag', 'drop' or 'fail', not {on_error!r}")


def split_valid(flagged: DataFrame):
    """(valid rows without ``error``, invalid rows with it) of a flagged DataFrame."""
    valid = flagged.where(F.col("error").isNull()).drop("error")
    invalid = flagged.where(F.col("error").isNotNull())
    return valid, invalid
