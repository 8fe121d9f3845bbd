"""Parsing operators: sensor lines to typed measurements.

Each operator takes a DataFrame with a string ``value`` column (one sensor
line per row) and adds columns; all other columns pass through. They are
stateless native expressions, identical on batch and streaming DataFrames.
Field rules:

* the tag is the first character of the line, case kept;
* fields are the line split on tab; measured and ground-truth fields are
  trimmed of spaces and CR and read as numbers (``functions.parse``);
* the timestamp is field 3 (lidar) or 4 (radar), an optionally signed integer.

Parsing is staged: the line is split once and every field trimmed once, each
in its own projection, so the generated code stays small and no field is
parsed twice. ``line_fields`` adds those staged columns (prefix ``_pm_``) and
``drop_line_fields`` removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse as P

GROUND_TRUTH_FIELDS = ("px", "py", "vx", "vy")
PREFIX = "_pm_"


def _c(name: str) -> Column:
    return F.col(PREFIX + name)


def line_fields(df: DataFrame, value="value") -> DataFrame:
    """Add the staged parse columns of the line in ``value``.

    ``_pm_t`` tag, ``_pm_n`` value count, ``_pm_nf`` field count, ``_pm_v1``..
    ``_pm_v3`` fields 1-3 as numbers, ``_pm_ts`` the timestamp of the tag's
    layout, ``_pm_g0``..``_pm_g3`` the ground-truth fields as numbers.
    """
    if (PREFIX + "t") in df.columns:
        return df
    v = P.col_of(value)
    df = df.withColumn(PREFIX + "f", P.fields(v)).withColumn(PREFIX + "t", P.first_char(v))
    df = df.withColumn(PREFIX + "n", P.n_values(_c("t"))).withColumn(PREFIX + "nf", F.size(_c("f")))
    raw = [(f"s{i}", P.trim_field(P.field_at(_c("f"), i))) for i in (1, 2, 3)]
    raw.append(("sts", P.trim_timestamp(P.field_at(_c("f"), _c("n") + F.lit(1)))))
    raw += [(f"sg{i}", P.trim_field(P.field_at(_c("f"), _c("n") + F.lit(2 + i)))) for i in range(4)]
    df = df.select("*", *[e.alias(PREFIX + nm) for nm, e in raw])
    nums = [(f"v{i}", P.number_of_trimmed(_c(f"s{i}"))) for i in (1, 2, 3)]
    nums.append(("ts", P.timestamp_of_trimmed(_c("sts"))))
    nums += [(f"g{i}", P.number_of_trimmed(_c(f"sg{i}"))) for i in range(4)]
    df = df.select("*", *[e.alias(PREFIX + nm) for nm, e in nums])
    # Emit the parsed fields through a one-row generator. A filter on them
    # (valid lines only, say) then stays above it instead of being pushed
    # down with the whole parse inlined into its condition once per use.
    keep = [c for c in df.columns if not c.startswith(PREFIX)]
    staged = ["t", "n", "nf"] + [nm for nm, _ in nums]
    row = F.struct(*[_c(nm).alias(PREFIX + nm) for nm in staged])
    return df.select(*keep, F.inline(F.array(row)))


def drop_line_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(PREFIX)])


def _known() -> Column:
    return _c("t").isin("L", "R")


def _enough() -> Column:
    return _known() & (_c("nf") >= _c("n") + F.lit(2))


def _values() -> Column:
    t = _c("t")
    a, b, c = _c("v1"), _c("v2"), _c("v3")
    return F.when(t == F.lit("L"), F.array(a, b)).when(t == F.lit("R"), F.array(a, b, c))


def _ground_truth() -> Column:
    present = _known() & (_c("nf") > _c("n") + F.lit(2))
    return F.when(present, F.struct(*[_c(f"g{i}").alias(nm) for i, nm in enumerate(GROUND_TRUTH_FIELDS)]))


def _add(df: DataFrame, value, name: str, expr_fn) -> DataFrame:
    had_fields = (PREFIX + "t") in df.columns
    out = line_fields(df, value).withColumn(name, expr_fn())
    return out if had_fields else drop_line_fields(out)


def with_sensor_type(df: DataFrame, value="value") -> DataFrame:
    """Tag each line with its first character (``sensor_type``): case kept, null for empty lines."""
    return df.withColumn("sensor_type", P.first_char(P.col_of(value)))


def with_timestamp(df: DataFrame, value="value") -> DataFrame:
    """Event time in microseconds (``timestamp_us``) from the field the tag dictates."""
    return _add(df, value, "timestamp_us", lambda: _c("ts"))


def with_measurement(df: DataFrame, value="value") -> DataFrame:
    """One record shape for both sensors (``measurement``).

    struct<raw_measurements, timestamp_us, sensor_type>; null when the tag is
    unknown or the line has fewer than n + 2 fields.
    """
    return _add(
        df,
        value,
        "measurement",
        lambda: F.when(
            _enough(),
            F.struct(_values().alias("raw_measurements"), _c("ts").alias("timestamp_us"), _c("t").alias("sensor_type")),
        ),
    )


def with_ground_truth(df: DataFrame, value="value") -> DataFrame:
    """True position and velocity (``ground_truth``) from the four fields after the timestamp.

    Null when the line has no field after the timestamp; a single field is
    null when missing or not a number.
    """
    return _add(df, value, "ground_truth", _ground_truth)


def with_lidar(df: DataFrame, value="value") -> DataFrame:
    """Typed lidar reading (``lidar``: px, py, timestamp) for lidar lines of 4+ fields, else null."""
    return _add(
        df,
        value,
        "lidar",
        lambda: F.when(
            (_c("t") == F.lit("L")) & (_c("nf") >= 4),
            F.struct(_c("v1").alias("px"), _c("v2").alias("py"), _c("ts").alias("timestamp")),
        ),
    )


def with_radar(df: DataFrame, value="value") -> DataFrame:
    """Typed radar reading (``radar``: rho, theta, rho_dot, timestamp) for radar lines of 5+ fields, else null."""
    return _add(
        df,
        value,
        "radar",
        lambda: F.when(
            (_c("t") == F.lit("R")) & (_c("nf") >= 5),
            F.struct(
                _c("v1").alias("rho"), _c("v2").alias("theta"), _c("v3").alias("rho_dot"), _c("ts").alias("timestamp")
            ),
        ),
    )


def parse_measurements(df: DataFrame, value="value", keep_fields: bool = False) -> DataFrame:
    """Parse every line into the measurements schema in one pass.

    Adds ``sensor_type`` ('L'/'R', else null), ``raw_measurements`` and
    ``timestamp_us`` (null when the tag is unknown or fields are too few) and
    ``ground_truth``. The line itself is kept, for validation and quarantine;
    with ``keep_fields`` the staged parse columns are kept for
    ``validate_measurements``.
    """
    staged = line_fields(df, value)
    out = (
        staged.withColumn("sensor_type", F.when(_known(), _c("t")))
        .withColumn("raw_measurements", F.when(_enough(), _values()))
        .withColumn("timestamp_us", F.when(_enough(), _c("ts")))
        .withColumn("ground_truth", _ground_truth())
    )
    return out if keep_fields else drop_line_fields(out)
