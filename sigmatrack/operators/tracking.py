"""Tracking operators on tables.

All of them work on every track at once and return DataFrames, so they chain
with ``DataFrame.transform``.

* ``track``: the core job. One hash shuffle on the track key, a sort within
  each partition, then an Arrow scan that advances all tracks of a batch
  together (see ``scan.TrackScanner``). The hot-key case is bounded in memory:
  a track is streamed through the scan, never collected.
* ``init_tracks``, ``with_time_delta``: built-in aggregates and windows.
* ``predict_tracks``, ``update_lidar``, ``update_radar``: one vectorised
  filter step per row, with no shuffle beyond picking the rows to step.
"""

from __future__ import annotations

from typing import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, FilterConfig
from ..session import run_dir
from . import _ukf
from .scan import ESTIMATE_NAMES, INTERNAL, KIND, NIS, PARAM, PROFILE, STATE_COV, STATE_X, TrackScanner, _list_to_matrix

DOUBLE_ARRAY = T.ArrayType(T.DoubleType())
# Noise profiles that advance together in one task.
PROFILE_BLOCK = 16


def _as_list(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def distinct_readings(readings: DataFrame, key=("track_id",), order_by=("seq",)) -> DataFrame:
    """Readings with exact repeats removed; rows equal on key and order are copies."""
    return readings.dropDuplicates(_as_list(key) + _as_list(order_by))


def latest_snapshots(states: DataFrame, key=("track_id",)) -> DataFrame:
    """The current saved state of each track: its row with the latest ``saved_at``.

    Uses ``max_by``, which aggregates partially before the shuffle, so a
    track with many snapshots costs one row per map task.
    """
    key = _as_list(key)
    cols = [c for c in states.columns if c not in key]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("saved_at")).alias("_s")
    return states.groupBy(*key).agg(latest).select(*key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def _profile_table(config, profiles):
    if profiles is None:
        cfg = config or DEFAULT_CONFIG
        return np.array([cfg.as_vector()]), None
    ids = list(profiles.keys())
    table = np.array([profiles[i].as_vector() for i in ids])
    return table, ids


def track(
    measurements: DataFrame,
    key: Sequence[str] | str = ("track_id",),
    order_by: Sequence[str] | str = ("seq",),
    config: FilterConfig | None = None,
    profiles: Mapping[object, FilterConfig] | None = None,
    profile_col: str | None = None,
    initial_states: DataFrame | None = None,
    resume_col: str | None = None,
    dedupe: bool = True,
    num_partitions: int | None = None,
    fan_out: tuple | None = None,
    sweep: Sequence[FilterConfig] | None = None,
    cov: bool = True,
    nis: bool = False,
    last_only: bool = False,
    give_up_above: float | None = None,
    truth: tuple | None = None,
    restart: bool = False,
) -> DataFrame:
    """Fuse each track's readings with the unscented filter: one estimate per reading.

    ``measurements`` needs the key and order columns plus ``sensor_type``
    ('L'/'R'), ``timestamp_us`` and ``raw_measurements`` (2 or 3 values); all
    its other columns pass through. Output adds ``px, py, vel, yaw, yaw_rate``
    and ``cov`` (25 values, row-major) after each reading.

    * The first reading of a track initialises it and is emitted as is; each
      later one predicts by the time since the previous reading and updates.
    * With ``dedupe`` a reading equal on key and order to the one before it is
      a copy and is applied once.
    * ``profiles`` maps values of ``profile_col`` (which must be part of
      ``key``) to configs, so several noise profiles run in one pass.
    * ``initial_states`` (key, ``resume_col``, ``timestamp_us``, ``x``,
      ``cov``) seeds tracks from saved states; readings whose ``resume_col``
      is not above the state's are skipped. States without that column seed
      their tracks for all readings.
    * ``fan_out = (column, array expression)`` runs each reading in several
      tracks at once (one per array element, e.g. one per noise profile).
      The column, which must be part of ``key``, is exploded before the
      shuffle, so the copies of one long track land in different tasks and
      run in parallel. The shuffle grows by the fan-out factor, but a
      reading costs far more to filter than to move.
    * ``sweep`` runs every track under each of these configs; the output column
      ``profile`` is the config's place in the list. Up to ``PROFILE_BLOCK`` of
      them advance together, so that a reading moves once for each block.
    * Without ``cov`` the covariance is left out, which is most of a row.
      ``nis`` adds the normalised innovation squared of each reading: its
      distance from the expected reading in units of the expected spread, null
      for a track's first and infinite where ``give_up_above`` leaves no estimate.
    * ``last_only`` gives only the row of each track's last applied reading.
    * A track whose covariance has no factor or inverse, or whose estimate is
      not finite, fails the job. With ``give_up_above`` it has null estimates
      from that reading on instead, if one of its values was above this
      bound before; 0 allows it for every track.
    * With ``restart`` a track that a step back in time, or over an hour ahead, has spoilt starts
      anew from the reading at hand, as in ``track_stream``. That step may lie before a saved state.
    * ``truth`` names two columns with the true position. The result is then not
      the estimates but what they miss by: parts of each track with ``n``
      readings that have a finite true position, ``squares``, their summed squared distance from it,
      and ``failed``, whether the track has null estimates. Sum them by track.
    """
    key = _as_list(key)
    order_by = _as_list(order_by)
    params, profile_ids = _profile_table(config, profiles)
    if profile_ids is not None and profile_col not in key:
        raise ValueError("profile_col must be one of the key columns")
    if fan_out is not None:
        if fan_out[0] not in key or initial_states is not None:
            raise ValueError("the fan-out column must be a key column, and saved states cannot be fanned out")
    copies, group = 1, key
    if sweep is not None:
        if not sweep or profiles or config or last_only or initial_states is not None:
            raise ValueError("a sweep needs configs, and takes no other config, saved states or last_only")
        params = np.array([c.as_vector() for c in sweep])
        blocks = -(-len(sweep) // PROFILE_BLOCK)
        copies, group = -(-len(sweep) // blocks), [PARAM, *key]

    def with_params(frame: DataFrame) -> DataFrame:
        if sweep is not None:
            return frame.withColumn(PARAM, F.explode(F.sequence(F.lit(0), F.lit(len(sweep) - 1), F.lit(copies))))
        if profile_ids is None:
            return frame.withColumn(PARAM, F.lit(0))
        lookup = F.create_map(*[x for i, p in enumerate(profile_ids) for x in (F.lit(p), F.lit(i))])
        return frame.withColumn(PARAM, F.coalesce(lookup[F.col(profile_col)], F.lit(-1)))

    df = measurements.withColumn(KIND, F.lit(1))
    if fan_out is not None:
        df = df.withColumn(fan_out[0], F.explode(fan_out[1]))
    df = with_params(df)
    if initial_states is not None:
        if resume_col is None and order_by[0] in initial_states.columns:
            resume_col = order_by[0]
        seeds = initial_states.select(
            *key,
            *([resume_col] if resume_col else []),
            F.col("timestamp_us"),
            F.col("x").alias(STATE_X),
            F.col("cov").alias(STATE_COV),
            F.lit(0).alias(KIND),
            F.lit(0).alias(PARAM),
        )
        df = df.withColumn(STATE_X, F.lit(None).cast(DOUBLE_ARRAY)).withColumn(
            STATE_COV, F.lit(None).cast(DOUBLE_ARRAY)
        )
        df = df.unionByName(seeds, allowMissingColumns=True)

    n_parts = num_partitions or _shuffle_partitions(df)
    df = df.repartition(n_parts, *group)
    df = df.sortWithinPartitions(*group, KIND, *order_by)

    extra = [("cov", DOUBLE_ARRAY, cov), (NIS, T.DoubleType(), nis), (PROFILE, T.IntegerType(), sweep is not None)]
    extra = [T.StructField(name, kind) for name, kind, wanted in extra if wanted]
    made = tuple(f.name for f in extra)
    passthrough = [f for f in df.schema.fields if f.name not in (*INTERNAL, *ESTIMATE_NAMES, "cov", *made)]
    out_schema = T.StructType(
        passthrough
        + [T.StructField(nm, T.DoubleType()) for nm in ESTIMATE_NAMES]
        + extra
    )
    if truth is not None:
        if last_only:
            raise ValueError("errors are summed over all readings, so last_only does not apply")
        kept = [df.schema[c] for c in key] + [T.StructField(PROFILE, T.IntegerType())] * (sweep is not None)
        sums = (("n", T.LongType()), ("squares", T.DoubleType()), ("failed", T.BooleanType()))
        out_schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in sums])
    arrow_fields = _arrow_fields(out_schema)

    def scan_partition(batches):
        scanner = TrackScanner(group, order_by, params, resume_col, dedupe, arrow_fields, copies, last_only, made,
                               give_up_above, truth, restart)
        held = None  # with last_only, a row that the next batch may replace
        for batch in batches:
            out = scanner.process(batch)
            if out.num_rows and last_only:
                if held is not None and any(held.column(c)[0].as_py() != out.column(c)[0].as_py() for c in key):
                    yield held
                held, out = out.slice(out.num_rows - 1), out.slice(0, out.num_rows - 1)
            if out.num_rows:
                yield out
        if held is not None:
            yield held

    return df.mapInArrow(scan_partition, out_schema)


def _arrow_fields(schema: T.StructType):
    """Arrow fields matching a Spark schema, for building output batches."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return list(to_arrow_schema(schema))


def init_tracks(
    measurements: DataFrame, key=("track_id",), order_by=("seq",), config: FilterConfig | None = None
) -> DataFrame:
    """Start a filter state for every track from its first reading.

    Lidar gives (px, py, 0, 0, 0); radar (rho cos phi, rho sin phi, rho_dot,
    phi, 0). The covariance is the configured initial diagonal, row-major.
    """
    cfg = config or DEFAULT_CONFIG
    key = _as_list(key)
    order_by = _as_list(order_by)
    order = F.struct(*[F.col(c) for c in order_by]) if len(order_by) > 1 else F.col(order_by[0])
    fields = list(dict.fromkeys(order_by + ["timestamp_us", "sensor_type", "raw_measurements"]))
    first = F.min_by(F.struct(*[F.col(c) for c in fields]), order).alias("_f")
    g = measurements.groupBy(*key).agg(first)
    raw = F.col("_f.raw_measurements")
    radar = F.col("_f.sensor_type") == F.lit("R")
    rho, phi, rho_dot = F.get(raw, 0), F.get(raw, 1), F.get(raw, 2)
    x = F.array(
        F.when(radar, rho * F.cos(phi)).otherwise(F.get(raw, 0)),
        F.when(radar, rho * F.sin(phi)).otherwise(F.get(raw, 1)),
        F.when(radar, rho_dot).otherwise(F.lit(0.0)),
        F.when(radar, phi).otherwise(F.lit(0.0)),
        F.lit(0.0),
    )
    diag = cfg.init_cov_diag
    cov = F.array(*[F.lit(float(diag[i]) if i == j else 0.0) for i in range(5) for j in range(5)])
    return g.select(
        *key,
        *[F.col(f"_f.{c}").alias(c) for c in order_by],
        F.col("_f.timestamp_us").alias("timestamp_us"),
        x.alias("x"),
        cov.alias("cov"),
    )


def with_time_delta(
    measurements: DataFrame, key=("track_id",), order_by=("seq",), work_dir: str | None = None
) -> DataFrame:
    """Seconds since the track's previous reading (either sensor); null on the first.

    Zero for tied timestamps and negative for a reading older than its
    predecessor. Copies of a reading count once. A long track is spread over
    many tasks; the intermediate table goes to ``work_dir``, by default a new
    folder under the session's checkpoint folder.
    """
    from .sequence import with_previous  # uses this module's helpers

    work_dir = work_dir or run_dir(measurements.sparkSession, "time_delta")
    prev = with_previous(measurements, key, order_by, ["timestamp_us"], work_dir)
    dt = (F.col("timestamp_us") - F.col("prev_timestamp_us")) / F.lit(1e6)
    return prev.withColumn("dt_s", dt).drop("prev_timestamp_us")


# -- one filter step per row ----------------------------------------------------


def _step_rows(df: DataFrame, mode: str, params: np.ndarray, key: list) -> DataFrame:
    """Run one vectorised filter step per row.

    ``mode`` is ``predict`` (columns x, cov, dt_s) or ``lidar``/``radar``
    (columns x, cov, timestamp_us, and the next reading as ``_r_ts``,
    ``_r_sensor``, ``_r_raw``, ``_r_seq``).
    """
    base = [f for f in df.schema.fields if not f.name.startswith("_r_") and f.name not in ("x", "cov", "dt_s")]
    fields = base + [T.StructField("x", DOUBLE_ARRAY), T.StructField("cov", DOUBLE_ARRAY)]
    if mode != "predict":
        fields.append(T.StructField("updated", T.BooleanType()))
    out_schema = T.StructType(fields)
    arrow_fields = _arrow_fields(out_schema)

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = _list_to_matrix(batch.column("x"), 5)
            P = _list_to_matrix(batch.column("cov"), 25).reshape(n, 5, 5)
            prm = np.repeat(params[:1], n, axis=0)
            cols = {
                f.name: batch.column(f.name)
                for f in arrow_fields
                if f.name in batch.schema.names and f.name not in ("x", "cov", "updated")
            }
            if mode == "predict":
                dt = np.asarray(batch.column("dt_s").to_numpy(zero_copy_only=False), dtype=np.float64)
                try:
                    _, x1, P1, _ = _ukf.predict(x, P, dt, prm)
                except np.linalg.LinAlgError as err:
                    bad = _ukf.first_failing(_ukf.predict, n, x, P, dt, prm)
                    ident = {k: batch.column(k)[bad or 0].as_py() for k in key}
                    raise _ukf.FilterError(f"track {ident}: covariance cannot be factorised") from err
                updated = None
            else:
                sensor = batch.column("_r_sensor").to_numpy(zero_copy_only=False)
                want = "L" if mode == "lidar" else "R"
                sel = np.asarray(sensor == want, dtype=bool)
                x1, P1 = x.copy(), P.copy()
                updated = sel
                if sel.any():
                    r_ts = batch.column("_r_ts").to_numpy(zero_copy_only=False)
                    ts = batch.column("timestamp_us").to_numpy(zero_copy_only=False)
                    idx = np.flatnonzero(sel)
                    dt = (r_ts[idx].astype(np.int64) - ts[idx].astype(np.int64)) / 1e6
                    z = _list_to_matrix(batch.column("_r_raw"), 3)[idx]
                    is_radar = np.full(idx.size, mode == "radar")
                    args = (x[idx], P[idx], dt, is_radar, z, prm[idx])
                    try:
                        xs, Ps = _ukf.step(*args)
                    except np.linalg.LinAlgError as err:
                        bad = _ukf.first_failing(_ukf.step, idx.size, *args)
                        ident = {k: batch.column(k)[int(idx[bad or 0])].as_py() for k in key}
                        raise _ukf.FilterError(f"track {ident}: covariance cannot be factorised or inverted") from err
                    x1[idx], P1[idx] = xs, Ps
                    sel_arr = pa.array(sel)
                    cols["timestamp_us"] = pa.compute.if_else(sel_arr, batch.column("_r_ts"), batch.column("timestamp_us"))
                    if "seq" in cols:
                        cols["seq"] = pa.compute.if_else(sel_arr, batch.column("_r_seq"), batch.column("seq"))
            arrays = [cols[f.name] for f in arrow_fields if f.name in cols]
            offsets5 = pa.array(np.arange(0, 5 * (n + 1), 5, dtype=np.int32))
            offsets25 = pa.array(np.arange(0, 25 * (n + 1), 25, dtype=np.int32))
            arrays.append(pa.ListArray.from_arrays(offsets5, pa.array(x1.reshape(-1))))
            arrays.append(pa.ListArray.from_arrays(offsets25, pa.array(P1.reshape(-1, 25).reshape(-1))))
            if updated is not None:
                arrays.append(pa.array(updated, type=pa.bool_()))
            schema = pa.schema(arrow_fields)
            yield pa.RecordBatch.from_arrays(
                [a.cast(f.type) if a.type != f.type else a for a, f in zip(arrays, schema)], schema=schema
            )

    return df.mapInArrow(run, out_schema)


def predict_tracks(
    states: DataFrame, dt: float | Column | str = 1.0, config: FilterConfig | None = None, key=("track_id",)
) -> DataFrame:
    """Forecast every state ``dt`` seconds ahead without a measurement.

    ``dt`` is a constant or a column (seconds). ``timestamp_us`` advances by
    ``dt``; ``x`` and ``cov`` become the predicted mean and covariance.
    """
    cfg = config or DEFAULT_CONFIG
    dt_col = F.col(dt) if isinstance(dt, str) else (dt if isinstance(dt, Column) else F.lit(float(dt)))
    df = states.withColumn("dt_s", dt_col.cast("double"))
    df = df.withColumn("timestamp_us", (F.col("timestamp_us") + F.round(F.col("dt_s") * 1e6)).cast("bigint"))
    return _step_rows(df, "predict", np.array([cfg.as_vector()]), _as_list(key))


def _next_reading(states: DataFrame, readings: DataFrame, key: list) -> DataFrame:
    """Each state with the track's first reading after the state's seq, if any."""
    s = states.select(*key, F.col("seq").alias("_s_seq"))
    after = readings.join(s, key).where(F.col("seq") > F.col("_s_seq"))
    first = after.groupBy(*key).agg(
        F.min_by(F.struct("seq", "timestamp_us", "sensor_type", "raw_measurements"), F.col("seq")).alias("_n")
    )
    nxt = first.select(
        *key,
        F.col("_n.seq").alias("_r_seq"),
        F.col("_n.timestamp_us").alias("_r_ts"),
        F.col("_n.sensor_type").alias("_r_sensor"),
        F.col("_n.raw_measurements").alias("_r_raw"),
    )
    return states.join(nxt, key, "left")


def update_lidar(states: DataFrame, readings: DataFrame, key=("track_id",), config: FilterConfig | None = None):
    """Advance each state to its next reading when that reading is lidar, and correct it.

    Other states pass through with ``updated`` false.
    """
    key = _as_list(key)
    cfg = config or DEFAULT_CONFIG
    return _step_rows(_next_reading(states, readings, key), "lidar", np.array([cfg.as_vector()]), key)


def update_radar(states: DataFrame, readings: DataFrame, key=("track_id",), config: FilterConfig | None = None):
    """Advance each state to its next reading when that reading is radar, and correct it."""
    key = _as_list(key)
    cfg = config or DEFAULT_CONFIG
    return _step_rows(_next_reading(states, readings, key), "radar", np.array([cfg.as_vector()]), key)


def last_states(measurements: DataFrame, key=("track_id",), order_by=("seq",), **options) -> DataFrame:
    """Track all readings and return each track's state after its last one: key, order columns, timestamp_us, x, cov.

    ``options`` are those of ``track``. Only one row for each track leaves the scan.
    """
    key, order_by = _as_list(key), _as_list(order_by)
    needed = dict.fromkeys([*key, *order_by, "sensor_type", "timestamp_us", "raw_measurements"])
    last = track(measurements.select(*needed), key, order_by, last_only=True, **options)
    x = F.array(*ESTIMATE_NAMES).alias("x")
    return last.select(*dict.fromkeys([*key, *order_by, "timestamp_us"]), x, "cov")


def final_states(estimates: DataFrame, key=("track_id",), order_by=("seq",)) -> DataFrame:
    """Each track's state after its last reading: key, order columns, timestamp, x, cov.

    ``max_by`` aggregates partially on the map side, so a hot track costs one
    row per map task in the shuffle.
    """
    key = _as_list(key)
    order_by = _as_list(order_by)
    order = F.struct(*[F.col(c) for c in order_by]) if len(order_by) > 1 else F.col(order_by[0])
    fields = list(dict.fromkeys(order_by + ["timestamp_us", "px", "py", "vel", "yaw", "yaw_rate", "cov"]))
    last = F.max_by(F.struct(*[F.col(c) for c in fields]), order).alias("_l")
    g = estimates.groupBy(*key).agg(last)
    return g.select(
        *key,
        *[F.col(f"_l.{c}").alias(c) for c in order_by],
        F.col("_l.timestamp_us").alias("timestamp_us"),
        F.array(*[F.col(f"_l.{c}") for c in ESTIMATE_NAMES]).alias("x"),
        F.col("_l.cov").alias("cov"),
    )
