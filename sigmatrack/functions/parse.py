"""Column expressions for sensor lines.

A sensor line is tab separated. Its first character picks the layout:

* lidar ``L, px, py, timestamp, gt_px, gt_py, gt_vx, gt_vy``
* radar ``R, rho, phi, rho_dot, timestamp, gt_px, gt_py, gt_vx, gt_vy``

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and behaves the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: an optionally signed decimal with optional fraction and exponent,
# or NaN, Infinity or inf in any case and with an optional sign.
NUMBER_PATTERN = r"\A(?:[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity))\z"
# A timestamp: an optionally signed run of decimal digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Characters trimmed from both ends of a measured or ground-truth field.
FIELD_TRIM = " \r"
# Characters trimmed from both ends of a timestamp field.
TIMESTAMP_TRIM = " \t\r"
TAB = "\t"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def first_char(value) -> Column:
    """First character of the line as it is; null for a null or empty line."""
    v = col_of(value)
    return F.when(F.length(v) > 0, F.substring(v, 1, 1))


def fields(value) -> Column:
    """The line split on tab, trailing empty fields kept."""
    return F.split(col_of(value), TAB, -1)


def n_values(tag) -> Column:
    """Number of measured values: 2 for lidar, 3 for radar, null otherwise."""
    t = col_of(tag)
    return F.when(t == F.lit("L"), F.lit(2)).when(t == F.lit("R"), F.lit(3))


def field_at(parts, index) -> Column:
    """Field ``index`` (0-based, int or column); null when the line is shorter."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.get(col_of(parts), idx)


def trim_field(c) -> Column:
    return F.btrim(col_of(c), F.lit(FIELD_TRIM))


def trim_timestamp(c) -> Column:
    return F.btrim(col_of(c), F.lit(TIMESTAMP_TRIM))


def number_of_trimmed(s) -> Column:
    """A trimmed field as a double: overflow gives infinity, anything not a number null.

    The cast reads every spelling of the pattern except a signed NaN, which
    the fallback covers.
    """
    s = col_of(s)
    return F.when(s.rlike(NUMBER_PATTERN), F.coalesce(s.try_cast("double"), F.lit(float("nan"))))


def timestamp_of_trimmed(s) -> Column:
    """A trimmed field as bigint microseconds; fractions, exponents and overflow give null."""
    s = col_of(s)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
