"""Tracking jobs over the ``readings``, ``track_states`` and ``filter_profiles`` tables.

Every job takes the folder that holds the tables (``<folder>/<name>.parquet``).
Readings repeated exactly count once: the tracker drops adjacent copies in its
sorted scan, and the pure-Spark jobs deduplicate on (track_id, seq).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FilterConfig
from ..operators import tracking as TR
from ..operators.report import to_cartesian, track_report, unpack_state
from ..operators.scan import ESTIMATE_NAMES
from ..operators.sequence import with_previous
from ..session import run_dir
from ..sources.report import read_report, write_report
from ..sources.state_table import finished_runs, new_run, read_states
from ..sources.tables import load

READING_COLUMNS = ("track_id", "seq", "sensor_type", "timestamp_us", "raw_measurements")
ESTIMATE_COLUMNS = ("track_id", "seq", "sensor_type", "timestamp_us", *ESTIMATE_NAMES, "cov")
STATE_COLUMNS = ("track_id", "seq", "timestamp_us", "x", "cov")
# Look-ahead times, in seconds, of the forecast job.
FORECAST_HORIZONS_S = (0.5, 1.0, 2.0, 5.0)
# End of the recording day, 2026-03-02 18:00:00 UTC, in microseconds.
END_OF_DAY_US = 1772474400000000
# Long gaps without radar, and noise settings that don't suit an object, drive some estimates beyond this. Rounding decides them from there on, and tracks may fail.
LOST_ABOVE = 1e8
# 95% bounds of the chi-square distribution with 2 (lidar) and 3 (radar) degrees of freedom.
NIS_BOUNDS = {"L": 5.991464547107979, "R": 7.814727903251179}


def readings(spark: SparkSession, tables: str, with_truth: bool = False) -> DataFrame:
    cols = READING_COLUMNS + (("ground_truth",) if with_truth else ())
    return load(spark, tables, "readings").select(*cols)


def distinct_readings(spark: SparkSession, tables: str, with_truth: bool = False) -> DataFrame:
    return TR.distinct_readings(readings(spark, tables, with_truth))


def current_states(spark: SparkSession, tables: str) -> DataFrame:
    """The latest snapshot of each track (copies count once)."""
    return TR.latest_snapshots(load(spark, tables, "track_states"))


def profiles(spark: SparkSession, tables: str) -> dict:
    """All noise profiles by id. They are settings, 13 numbers each, that every tracking task needs."""
    rows = load(spark, tables, "filter_profiles").collect()
    return {r["profile_id"]: (r["name"], FilterConfig.from_profile(r)) for r in rows}


def _swept(spark: SparkSession, tables: str, rows: DataFrame, **options) -> DataFrame:
    """``rows`` tracked under every noise profile, with the profile's profile_id and name."""
    found = sorted((i, name, config) for i, (name, config) in profiles(spark, tables).items())
    names = [(place, i, name) for place, (i, name, _) in enumerate(found)]
    names = spark.createDataFrame(names, "profile int, profile_id bigint, name string")
    if not found:
        found = [(None, None, FilterConfig())]  # its rows find no name below
    est = TR.track(rows, sweep=[config for _, _, config in found], cov=False, **options)
    return est.join(names, "profile")


def profile_named(spark: SparkSession, tables: str, name: str) -> FilterConfig:
    rows = load(spark, tables, "filter_profiles").where(F.col("name") == F.lit(name)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one noise profile named {name!r}, found {len(rows)}")
    return FilterConfig.from_profile(rows[0])


# -- the tracker ------------------------------------------------------------------


def track_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fused estimate after every reading of every track, default filter settings."""
    return TR.track(readings(spark, tables)).select(*ESTIMATE_COLUMNS)


def track_event_time_order_job(spark: SparkSession, tables: str) -> DataFrame:
    """As ``track_job``, each track ordered by sensor time, then sensor ('L' first), then seq."""
    est = TR.track(readings(spark, tables), order_by=("timestamp_us", "sensor_type", "seq"))
    return est.select(*ESTIMATE_COLUMNS)


def lidar_only_tracking_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tracks from their lidar readings alone; time steps span the removed radar readings.

    A track that fails after its values have passed ``LOST_ABOVE`` has null estimates from there on.
    """
    r = readings(spark, tables).where(F.col("sensor_type") == F.lit("L"))
    return TR.track(r, give_up_above=LOST_ABOVE).select(*ESTIMATE_COLUMNS)


def radar_only_tracking_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tracks from their radar readings alone; the first one sets speed and heading."""
    r = readings(spark, tables).where(F.col("sensor_type") == F.lit("R"))
    return TR.track(r).select(*ESTIMATE_COLUMNS)


def track_with_profile_job(spark: SparkSession, tables: str, profile: str = "urban_car") -> DataFrame:
    """Tracks with one named noise profile instead of the defaults.

    Settings that don't suit an object can drive its estimate beyond ``LOST_ABOVE``. If its filter then fails, its
    estimates are null from there on, and the other tracks go on.
    """
    cfg = profile_named(spark, tables, profile)
    return TR.track(readings(spark, tables), config=cfg, give_up_above=LOST_ABOVE).select(*ESTIMATE_COLUMNS)


def track_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """The nine-column report per reading: estimate, measured and true position."""
    return track_report(TR.track(readings(spark, tables, with_truth=True), cov=False))


REPORT_SCHEMA = (
    "track_id bigint, seq bigint, px double, py double, vel double, yaw double, yaw_rate double, "
    "p1 double, p2 double, px_gt double, py_gt double"
)


def write_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the report as headerless CSV (append) and read it back."""
    path = run_dir(spark, "report")
    write_report(track_report_job(spark, tables), path)
    return read_report(spark, path, REPORT_SCHEMA)


def final_track_states_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each track's state after its last reading, written as a state table and read back."""
    states = TR.last_states(readings(spark, tables))
    path = run_dir(spark, "final_states")
    states.write.parquet(path)
    return spark.read.parquet(path)


def forecast_horizons_job(spark: SparkSession, tables: str, horizons=FORECAST_HORIZONS_S) -> DataFrame:
    """Where every object will be 0.5, 1, 2 and 5 s after its last reading."""
    final = TR.last_states(readings(spark, tables))
    ahead = final.withColumn("horizon_s", F.explode(F.array(*[F.lit(float(h)) for h in horizons])))
    pred = TR.predict_tracks(ahead, dt=F.col("horizon_s"))
    return unpack_state(pred).select("track_id", "horizon_s", "timestamp_us", *ESTIMATE_NAMES)


# -- building blocks ---------------------------------------------------------------


def init_tracks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Initial filter state of every track from its lowest-seq reading."""
    return TR.init_tracks(readings(spark, tables))


def readings_with_previous(spark: SparkSession, tables: str, cols=("timestamp_us",)) -> DataFrame:
    """Distinct readings with the previous reading's ``cols`` (``prev_`` prefix) and ``dt_s``.

    Uses the range-partitioned ``with_previous``, so a long track is spread
    over many tasks; the intermediate table goes under the checkpoint folder.
    """
    r = readings(spark, tables).select("track_id", "seq", "sensor_type", "timestamp_us")
    prev = with_previous(r, "track_id", "seq", list(cols), run_dir(spark, "previous_reading"))
    return prev.withColumn("dt_s", (F.col("timestamp_us") - F.col("prev_timestamp_us")) / F.lit(1e6))


def with_time_delta_job(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds since each track's previous reading."""
    r = readings(spark, tables).select("track_id", "seq", "timestamp_us")
    return TR.with_time_delta(r, work_dir=run_dir(spark, "time_delta")).select("track_id", "seq", "timestamp_us", "dt_s")


def to_cartesian_job(spark: SparkSession, tables: str) -> DataFrame:
    """Measured position of every reading in metres."""
    return to_cartesian(distinct_readings(spark, tables)).select("track_id", "seq", "sensor_type", "p1", "p2")


def unpack_state_job(spark: SparkSession, tables: str) -> DataFrame:
    """Saved state vectors as named columns, one row per (track_id, saved_at)."""
    s = load(spark, tables, "track_states").dropDuplicates(["track_id", "saved_at"])
    return unpack_state(s).select("track_id", "saved_at", *ESTIMATE_NAMES)


def predict_tracks_job(spark: SparkSession, tables: str, dt: float = 1.0) -> DataFrame:
    """Every current saved state forecast ``dt`` seconds ahead."""
    return TR.predict_tracks(current_states(spark, tables).select(*STATE_COLUMNS), dt=dt).select(*STATE_COLUMNS)


def predict_to_time_job(spark: SparkSession, tables: str, at_us: int = END_OF_DAY_US) -> DataFrame:
    """Every current saved state brought to one common time ``at_us``."""
    s = current_states(spark, tables).select(*STATE_COLUMNS)
    dt = (F.lit(at_us) - F.col("timestamp_us")) / F.lit(1e6)
    pred = TR.predict_tracks(s, dt=dt)
    return pred.withColumn("timestamp_us", F.lit(at_us).cast("bigint")).select(*STATE_COLUMNS)


def update_lidar_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current states advanced to their next reading where it is lidar."""
    s = current_states(spark, tables).select(*STATE_COLUMNS)
    return TR.update_lidar(s, readings(spark, tables)).select(*STATE_COLUMNS, "updated")


def update_radar_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current states advanced to their next reading where it is radar."""
    s = current_states(spark, tables).select(*STATE_COLUMNS)
    return TR.update_radar(s, readings(spark, tables)).select(*STATE_COLUMNS, "updated")


def resume_tracking_from_states_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimates after each reading that follows its track's current snapshot."""
    seeds = current_states(spark, tables).select(*STATE_COLUMNS)
    est = TR.track(readings(spark, tables), initial_states=seeds, resume_col="seq")
    return est.select("track_id", "seq", "timestamp_us", *ESTIMATE_NAMES, "cov")


def merge_states(target: DataFrame, source: DataFrame, key=("track_id",)) -> DataFrame:
    """Upsert: a track with a source row takes it (saved now); others keep their target row."""
    key = list(key)
    src = source.select(*key, *[F.col(c).alias(f"_n_{c}") for c in ("seq", "timestamp_us", "x", "cov")])
    joined = target.join(src, key, "full_outer")
    new = F.col("_n_seq").isNotNull()
    return joined.select(
        *key,
        *[F.when(new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in ("seq", "timestamp_us", "x", "cov")],
        F.when(new, F.current_timestamp()).otherwise(F.col("saved_at")).alias("saved_at"),
    )


def advance_states(rows: DataFrame, table: str, start: DataFrame) -> DataFrame:
    """Track the readings that follow the states saved in ``table``, merge the new states in and return the table.

    ``start`` (track_id, seq, timestamp_us, x, cov, saved_at) stands for the table
    until a first run has finished. See ``sources.state_table`` for how it is kept.
    """
    spark = rows.sparkSession
    saved = read_states(spark, table)
    saved = start if saved is None else saved
    new = TR.last_states(rows, initial_states=saved.select(*STATE_COLUMNS), resume_col="seq")
    folder = new_run(table, max(finished_runs(spark, table), default=0) + 1)
    merge_states(saved, new).write.parquet(f"{folder}/states")
    return read_states(spark, table)


def upsert_track_states_job(spark: SparkSession, tables: str) -> DataFrame:
    """The state table after one run: each track's newest state, with the given snapshots to start from."""
    start = current_states(spark, tables).select(*STATE_COLUMNS, "saved_at")
    return advance_states(readings(spark, tables), run_dir(spark, "track_states"), start)


# -- accuracy -----------------------------------------------------------------------


def _sq(a, b):
    return F.pow(F.col(a) - F.col(b), 2)


def _rmse(a, b, where=None):
    d = _sq(a, b) if where is None else F.when(where, _sq(a, b))
    return F.sqrt(F.avg(d))


def _with_truth_flags(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_has_pos", F.col("ground_truth.px").isNotNull() & F.col("ground_truth.py").isNotNull()
    ).withColumn("_has_vel", F.col("ground_truth.vx").isNotNull() & F.col("ground_truth.vy").isNotNull())


def _scored(est: DataFrame) -> DataFrame:
    return _with_truth_flags(est).select(
        "*",
        F.col("ground_truth.px").alias("_gpx"),
        F.col("ground_truth.py").alias("_gpy"),
        F.col("ground_truth.vx").alias("_gvx"),
        F.col("ground_truth.vy").alias("_gvy"),
        (F.col("vel") * F.cos("yaw")).alias("_evx"),
        (F.col("vel") * F.sin("yaw")).alias("_evy"),
    )


def _accuracy_aggs(raw: bool = False):
    pos, vel = F.col("_has_pos"), F.col("_has_vel")
    aggs = [
        F.count(F.when(pos, 1)).alias("n_pos"),
        _rmse("px", "_gpx", pos).alias("est_rmse_px"),
        _rmse("py", "_gpy", pos).alias("est_rmse_py"),
    ]
    if raw:
        aggs += [_rmse("p1", "_gpx", pos).alias("raw_rmse_px"), _rmse("p2", "_gpy", pos).alias("raw_rmse_py")]
    aggs += [
        F.count(F.when(vel, 1)).alias("n_vel"),
        _rmse("_evx", "_gvx", vel).alias("est_rmse_vx"),
        _rmse("_evy", "_gvy", vel).alias("est_rmse_vy"),
    ]
    return aggs


def _fused_with_truth(spark: SparkSession, tables: str) -> DataFrame:
    return TR.track(readings(spark, tables, with_truth=True), cov=False)


def track_accuracy_rmse_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per-track RMSE of fused position and velocity against ground truth."""
    s = _scored(_fused_with_truth(spark, tables))
    g = s.groupBy("track_id").agg(*_accuracy_aggs())
    return g.where(F.col("n_pos") > 0).select(
        "track_id",
        "n_pos",
        F.col("est_rmse_px").alias("rmse_px"),
        F.col("est_rmse_py").alias("rmse_py"),
        "n_vel",
        F.col("est_rmse_vx").alias("rmse_vx"),
        F.col("est_rmse_vy").alias("rmse_vy"),
    )


def measurement_accuracy_rmse_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per track and sensor, RMSE of the raw measured position against ground truth."""
    r = to_cartesian(distinct_readings(spark, tables, with_truth=True))
    r = r.where(F.col("ground_truth.px").isNotNull() & F.col("ground_truth.py").isNotNull())
    r = r.withColumn("_gpx", F.col("ground_truth.px")).withColumn("_gpy", F.col("ground_truth.py"))
    return r.groupBy("track_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n"), _rmse("p1", "_gpx").alias("rmse_px"), _rmse("p2", "_gpy").alias("rmse_py")
    )


def overall_accuracy_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pooled RMSE over all readings: fused estimate and raw measurement."""
    s = _scored(to_cartesian(_fused_with_truth(spark, tables)))
    return s.agg(*_accuracy_aggs(raw=True)).select(
        "n_pos", "est_rmse_px", "est_rmse_py", "raw_rmse_px", "raw_rmse_py", "n_vel", "est_rmse_vx", "est_rmse_vy"
    )


def sensor_ablation_rmse_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per track, fused vs lidar-only vs radar-only position RMSE.

    One tracker pass: each reading enters the 'fused' track and the track of
    its own sensor's mode, keyed by (mode, track_id); the modes are added
    before the shuffle, so a long track's modes run in different tasks. Only estimates
    that exist count (see ``lidar_only_tracking_job``).
    """
    r = readings(spark, tables, with_truth=True)
    own = F.when(F.col("sensor_type") == F.lit("L"), F.lit("lidar")).otherwise(F.lit("radar"))
    modes = ("mode", F.array(F.lit("fused"), own))
    est = _scored(TR.track(r, key=("mode", "track_id"), fan_out=modes, cov=False, give_up_above=LOST_ABOVE))
    pos = F.col("_has_pos") & F.col("px").isNotNull()
    g = est.groupBy("track_id", "mode").agg(
        F.count(F.when(pos, 1)).alias("n"),
        _rmse("px", "_gpx", pos).alias("rmse_px"),
        _rmse("py", "_gpy", pos).alias("rmse_py"),
    )
    return g.where(F.col("n") > 0)


def profile_sweep_rmse_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pooled estimate RMSE for every noise profile, all profiles in one tracker pass.

    The profiles of a track advance side by side, so each reading is moved once
    for many profiles. A track that is lost under a profile (see ``track_with_profile_job``)
    counts with the estimates that it has.
    """
    est = _scored(_swept(spark, tables, readings(spark, tables, with_truth=True), give_up_above=LOST_ABOVE))
    return est.groupBy("profile_id", "name").agg(*_accuracy_aggs()).select(
        "profile_id",
        "name",
        "n_pos",
        F.col("est_rmse_px").alias("rmse_px"),
        F.col("est_rmse_py").alias("rmse_py"),
        "n_vel",
        F.col("est_rmse_vx").alias("rmse_vx"),
        F.col("est_rmse_vy").alias("rmse_vy"),
    )


def filter_consistency_nis_job(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each profile's noise settings fit the data, by sensor.

    share_above is the part of the readings that are further from the expected
    one than 95% should be under the profile's settings. Fitting settings give
    about 0.05; more means that they promise too much precision. Readings of a track that
    is lost under a profile (see ``track_with_profile_job``) are above the bound.
    """
    est = _swept(spark, tables, readings(spark, tables), nis=True, give_up_above=LOST_ABOVE).where("nis is not null")
    bound = F.when(F.col("sensor_type") == "L", NIS_BOUNDS["L"]).otherwise(NIS_BOUNDS["R"])
    above = F.avg((F.col("nis") > bound).cast("double"))
    return est.groupBy("profile_id", "name", "sensor_type").agg(F.count("*").alias("n"), above.alias("share_above"))


# -- reading health ------------------------------------------------------------------


def reading_cadence_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per track counts, time span, tied and backward steps and the largest gap."""
    d = readings_with_previous(spark, tables)
    return d.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("sensor_type") == F.lit("L"), 1)).alias("n_lidar"),
        F.count(F.when(F.col("sensor_type") == F.lit("R"), 1)).alias("n_radar"),
        F.min("timestamp_us").alias("first_ts_us"),
        F.max("timestamp_us").alias("last_ts_us"),
        F.count(F.when(F.col("dt_s") == 0, 1)).alias("n_tied"),
        F.count(F.when(F.col("dt_s") < 0, 1)).alias("n_backward"),
        F.max("dt_s").alias("max_gap_s"),
    )


def out_of_order_readings_job(spark: SparkSession, tables: str) -> DataFrame:
    """Readings older than the previous reading of their track (a negative time step)."""
    r = readings_with_previous(spark, tables, cols=("seq", "timestamp_us"))
    late = r.where(F.col("timestamp_us") < F.col("prev_timestamp_us"))
    return late.select("track_id", "seq", "timestamp_us", "prev_seq", "prev_timestamp_us", "dt_s")


def state_health_check_job(spark: SparkSession, tables: str) -> DataFrame:
    """Saved states checked before resuming: sizes, finiteness, symmetry, positive definiteness."""
    from ..operators.states import health_check

    s = load(spark, tables, "track_states").dropDuplicates(["track_id", "saved_at"])
    return health_check(s).select(
        "track_id", "saved_at", "x_len", "cov_len", "finite", "max_asymmetry", "min_eigenvalue", "positive_definite"
    )

