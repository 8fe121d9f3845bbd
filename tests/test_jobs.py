"""Jobs checked by brute force, exact round trips and accuracy on their own small inputs."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from folders import tables
from sigmatrack.operators.parse import parse_measurements, with_sensor_type
from sigmatrack.operators.validate import validate_measurements
from sigmatrack.plans import ingest
from sigmatrack.plans import tracking as trk
from sigmatrack.sources.logs import read_sensor_log

SMALL = tables("sf0.001")
ODD = tables("odd")

# Made-up sensor lines covering each rule; tabs separate fields.
LINES = [
    (1, None, "empty", None),
    (2, "", "empty", None),
    (3, "X\t1\t2\t10\t0\t0\t0\t0", "unknown_sensor", None),
    (4, " L\t1\t2\t10", "unknown_sensor", None),
    (5, "l\t1\t2\t10", "unknown_sensor", None),
    (6, "L\t1\tabc\t10\t0\t0\t0\t0", "bad_value", None),
    (7, "L\t1\t2\t1.5\t0\t0\t0\t0", "bad_timestamp", None),
    (8, "R\t1\t2", "too_few_fields", None),
    (9, "L\tNaN\t2\t10\t0\t0\t0\t0", "not_finite", None),
    (10, "L\t1\t2\t10", None, ([1.0, 2.0], 10, None)),
    (11, "L\t1\t2\t10\t0\t0\t0\t0\t9\t9", None, ([1.0, 2.0], 10, (0.0, 0.0, 0.0, 0.0))),
    (12, "LIDAR\t1\t2\t10\t0\t0\t0\t0", None, ([1.0, 2.0], 10, (0.0, 0.0, 0.0, 0.0))),
    (13, "R\t2.0e+01\t-1.5\t+3\t 77 \t1\tn/a\t-\r", None, ([20.0, -1.5, 3.0], 77, (1.0, None, None, None))),
    (14, "R\t1,25\t0\t0\t5", "bad_value", None),
    (15, "R\t1\t0\t0\t5e3", "bad_timestamp", None),
    (16, "L\t-inf\t2\t10", "not_finite", None),
    (17, "L\t1e999\t2\t10", "not_finite", None),
    (18, "L\t.5\t5.\t-7\t1\t2\t3", None, ([0.5, 5.0], -7, (1.0, 2.0, 3.0, None))),
    (19, "R\t1\t2\t3\t99999999999999999999", "bad_timestamp", None),
    (20, "L\t1\t2\t3\t\t\t\t\t", None, ([1.0, 2.0], 3, (None, None, None, None))),
    (21, "L\t+NaN\t2\t3", "not_finite", None),
]


def lines_df(spark):
    return spark.createDataFrame([(0, i, v) for i, v, _, _ in LINES], "partition int, seq bigint, value string")


def test_line_rules(spark):
    rows = {r["seq"]: r for r in validate_measurements(parse_measurements(lines_df(spark)), on_error="flag").collect()}
    for i, _, error, parsed in LINES:
        r = rows[i]
        assert r["error"] == error, (i, r["error"], error)
        if parsed is not None:
            raw, ts, gt = parsed
            assert r["raw_measurements"] == raw and r["timestamp_us"] == ts
            if gt is None:
                assert r["ground_truth"] is None
            else:
                assert [r["ground_truth"][k] for k in ("px", "py", "vx", "vy")] == list(gt)
    tags = {r["seq"]: r["sensor_type"] for r in with_sensor_type(lines_df(spark)).collect()}
    assert tags[4] == " " and tags[5] == "l" and tags[12] == "L" and tags[1] is None and tags[2] is None


def test_strict_validation_fails_naming_the_line(spark):
    strict = validate_measurements(parse_measurements(lines_df(spark)), on_error="fail")
    with pytest.raises(Exception, match=r"partition=0 seq=\d+ error=\w+"):
        strict.select("seq").count()
    ok = lines_df(spark).where(F.col("seq") >= 10).where(~F.col("seq").isin(14, 15, 16, 17, 19, 21))
    assert validate_measurements(parse_measurements(ok), on_error="fail").count() == 6


def test_strict_job_fails_on_the_topic(spark):
    with pytest.raises(Exception, match=r"invalid sensor line: partition=\d+ seq=\d+ error=\w+"):
        ingest.validate_measurements_strict_job(spark, SMALL).write.format("noop").mode("overwrite").save()


def test_quarantine_covers_every_line_once(spark):
    valid = ingest.quarantine_invalid_lines_job(spark, ODD)
    flagged = ingest.validate_measurements_job(spark, ODD)
    assert valid.count() == flagged.where(F.col("error").isNull()).count()
    assert valid.count() + flagged.where(F.col("error").isNotNull()).count() == ingest.read_kafka_job(spark, ODD).count()


def test_retried_messages_brute_force(spark):
    m = spark.read.parquet(f"{ODD}/sensor_messages.parquet").where("topic = 'sensor-data' AND value IS NOT NULL").collect()
    groups = {}
    for r in m:
        groups.setdefault((None if r["key"] is None else bytes(r["key"]), bytes(r["value"])), []).append(r["offset"])
    want = {(None if k is None else k.decode("utf-8", "replace"), v.decode("utf-8", "replace")): sorted(o)
            for (k, v), o in groups.items() if len(o) > 1}
    got = {(r["track_key"], r["value"]): r["offsets"] for r in ingest.retried_messages_job(spark, ODD).collect()}
    assert got == want


def test_write_report_round_trip(spark):
    back = trk.write_report_job(spark, SMALL)
    direct = trk.track_report_job(spark, SMALL)
    a = {(r["track_id"], r["seq"]): r for r in back.collect()}
    b = {(r["track_id"], r["seq"]): r for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == b[k]


def test_read_sensor_log_from_files(spark, scratch_dir):
    # Made-up recordings: CRLF endings, a header, a blank last line.
    files = {"run-a.tsv": "L\t1\t2\t10\r\nR\t1\t0\t0\t20\r\n", "run-b.tsv": "header\nL\t1\t2\t10\n\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as fh:
            fh.write(text)
    got = sorted((os.path.basename(r["path"]), r["line_no"], r["value"]) for r in read_sensor_log(spark, scratch_dir).collect())
    assert got == [("run-a.tsv", 1, "L\t1\t2\t10\r"), ("run-a.tsv", 2, "R\t1\t0\t0\t20\r"),
                   ("run-b.tsv", 1, "header"), ("run-b.tsv", 2, "L\t1\t2\t10"), ("run-b.tsv", 3, "")]


def test_state_health_check_brute_force(spark):
    got = {(r["track_id"], r["saved_at"]): r for r in trk.state_health_check_job(spark, ODD).collect()}
    for r in spark.read.parquet(f"{ODD}/track_states.parquet").dropDuplicates(["track_id", "saved_at"]).collect():
        g = got[(r["track_id"], r["saved_at"])]
        x, cov = np.array(r["x"], float), np.array(r["cov"], float)
        finite = bool(np.all(np.isfinite(x)) and np.all(np.isfinite(cov)))
        assert g["x_len"] == len(x) and g["cov_len"] == len(cov) and g["finite"] == finite
        if len(cov) == 25 and finite:
            C = cov.reshape(5, 5)
            assert math.isclose(g["max_asymmetry"], np.abs(C - C.T).max(), rel_tol=1e-9, abs_tol=1e-300)
            lam = np.linalg.eigvalsh((C + C.T) / 2)[0]
            assert math.isclose(g["min_eigenvalue"], lam, rel_tol=1e-9, abs_tol=1e-12)
            assert g["positive_definite"] == (lam > 0)
        else:
            assert g["max_asymmetry"] is None and g["min_eigenvalue"] is None and g["positive_definite"] is None


def test_latency_percentiles_are_ranked_values(spark):
    got = {r["partition"]: r for r in ingest.ingest_latency_percentiles_job(spark, SMALL).collect()}
    lines = ingest.topic_lines(spark, SMALL, keep=("timestamp",))
    valid = validate_measurements(parse_measurements(lines), on_error="drop")
    lat = valid.select("partition", ((F.unix_micros("timestamp") - F.col("timestamp_us")) / 1e6).alias("l")).collect()
    by = {}
    for r in lat:
        by.setdefault(r["partition"], []).append(r["l"])
    assert got.keys() == by.keys()
    for p, values in by.items():
        values = sorted(values)
        n = len(values)
        assert got[p]["messages"] == n and got[p]["max_latency_s"] == values[-1]
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[p][col]]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1)


def test_upsert_is_idempotent_and_complete(spark):
    first = trk.upsert_track_states_job(spark, ODD)
    second = trk.upsert_track_states_job(spark, ODD)
    cols = ["track_id", "seq", "timestamp_us", "x", "cov"]
    a = sorted(tuple(r) for r in first.select(*cols).collect())
    b = sorted(tuple(r) for r in second.select(*cols).collect())
    assert a == b
    ids = {r[0] for r in a}
    states = {r["track_id"] for r in spark.read.parquet(f"{ODD}/track_states.parquet").select("track_id").collect()}
    readings = {r["track_id"] for r in spark.read.parquet(f"{ODD}/readings.parquet").select("track_id").collect()}
    assert ids == states | readings and len(ids) == len(a)


def test_final_states_and_forecasts(spark):
    final = {r["track_id"]: r for r in trk.final_track_states_job(spark, SMALL).collect()}
    est = trk.track_job(spark, SMALL).collect()
    last = {}
    for r in est:
        if r["track_id"] not in last or r["seq"] > last[r["track_id"]]["seq"]:
            last[r["track_id"]] = r
    assert final.keys() == last.keys()
    for tid, r in last.items():
        assert final[tid]["x"] == [r["px"], r["py"], r["vel"], r["yaw"], r["yaw_rate"]] and final[tid]["cov"] == r["cov"]
    fc = trk.forecast_horizons_job(spark, SMALL).collect()
    assert len(fc) == 4 * len(final)
    for r in fc:
        assert r["timestamp_us"] == final[r["track_id"]]["timestamp_us"] + int(r["horizon_s"] * 1e6)


def test_profile_sweep_reference_row_equals_overall_accuracy(spark):
    sweep = {r["name"]: r for r in trk.profile_sweep_rmse_job(spark, SMALL).collect()}
    overall = trk.overall_accuracy_job(spark, SMALL).collect()[0]
    ref = sweep["reference"]
    assert ref["n_pos"] == overall["n_pos"] and ref["n_vel"] == overall["n_vel"]
    for a, b in (("rmse_px", "est_rmse_px"), ("rmse_py", "est_rmse_py"), ("rmse_vx", "est_rmse_vx")):
        assert math.isclose(ref[a], overall[b], rel_tol=1e-9)


def test_fused_estimates_beat_raw_readings_on_smooth_tracks(spark):
    # Simulated objects on gentle arcs with noise close to the filter's settings.
    rng = np.random.default_rng(7)
    rows = []
    for tid in range(20):
        v, w, yaw0 = 3 + tid % 4, 0.05 * ((tid % 5) - 2), 0.3 * (tid % 7 - 3)
        for k in range(120):
            t = 0.1 * k
            px = 30 + tid + v / w * (math.sin(yaw0 + w * t) - math.sin(yaw0)) if w else 30 + tid + v * t * math.cos(yaw0)
            py = tid - 5 + (v / w * (math.cos(yaw0) - math.cos(yaw0 + w * t)) if w else v * t * math.sin(yaw0))
            gt = {"px": px, "py": py, "vx": v * math.cos(yaw0 + w * t), "vy": v * math.sin(yaw0 + w * t)}
            if (k + tid) % 2:
                z = [px + 0.15 * rng.normal(), py + 0.15 * rng.normal()]
                s = "L"
            else:
                r = math.hypot(px, py)
                z = [r + 0.3 * rng.normal(), math.atan2(py, px) + 0.03 * rng.normal(), (px * gt["vx"] + py * gt["vy"]) / r + 0.3 * rng.normal()]
                s = "R"
            rows.append((tid, k, s, 1_000_000 + k * 100_000, z, gt))
    df = spark.createDataFrame(rows, "track_id bigint, seq bigint, sensor_type string, timestamp_us bigint, "
                                     "raw_measurements array<double>, ground_truth struct<px:double,py:double,vx:double,vy:double>")
    from sigmatrack.operators import tracking as TR
    from sigmatrack.operators.report import to_cartesian

    est = to_cartesian(TR.track(df)).where(F.col("seq") >= 20)
    score = est.select(
        F.sqrt(F.avg((F.col("px") - F.col("ground_truth.px")) ** 2)).alias("est"),
        F.sqrt(F.avg((F.col("p1") - F.col("ground_truth.px")) ** 2)).alias("raw"),
    ).collect()[0]
    assert score["est"] < score["raw"]


def test_health_check_flags_bad_states(spark):
    from sigmatrack.operators.states import health_check

    eye = [1.0 if i % 6 == 0 else 0.0 for i in range(25)]
    asym = list(eye)
    asym[1] = 1e-3
    indefinite = list(eye)
    indefinite[0] = -1.0
    rows = [
        (1, [0.0] * 5, eye),
        (2, [0.0] * 4, eye),
        (3, [float("nan")] + [0.0] * 4, eye),
        (4, [0.0] * 5, eye[:24]),
        (5, [0.0] * 5, asym),
        (6, [0.0] * 5, indefinite),
        (7, [None] + [0.0] * 4, eye),
    ]
    df = spark.createDataFrame(rows, "track_id bigint, x array<double>, cov array<double>")
    got = {r["track_id"]: r for r in health_check(df).collect()}
    assert got[1]["positive_definite"] and got[1]["max_asymmetry"] == 0.0 and got[1]["min_eigenvalue"] == 1.0
    assert got[2]["x_len"] == 4 and got[2]["finite"]
    assert not got[3]["finite"] and got[3]["min_eigenvalue"] is None
    assert got[4]["cov_len"] == 24 and got[4]["positive_definite"] is None
    assert abs(got[5]["max_asymmetry"] - 1e-3) < 1e-15
    assert got[6]["positive_definite"] is False and got[6]["min_eigenvalue"] == -1.0
    assert got[7]["finite"] is False


def test_predict_to_time_lands_on_the_common_time(spark):
    rows = trk.predict_to_time_job(spark, SMALL).collect()
    snaps = trk.current_states(spark, SMALL).collect()
    assert len(rows) == len(snaps) == len({r["track_id"] for r in snaps})
    assert all(r["timestamp_us"] == trk.END_OF_DAY_US for r in rows)
    seqs = {r["track_id"]: r["seq"] for r in snaps}
    assert all(r["seq"] == seqs[r["track_id"]] for r in rows)


def test_spread_follows_the_argument_or_the_setting(spark):
    from sigmatrack.sources.tables import SPREAD_SETTING, spread

    rows = spark.range(0, 1000, numPartitions=1).withColumn("v", F.col("id") * 3)
    assert spread(rows) is rows
    assert spread(rows, 3).rdd.getNumPartitions() == 3
    spark.conf.set(SPREAD_SETTING, "5")
    try:
        dealt = spread(rows)
    finally:
        spark.conf.unset(SPREAD_SETTING)
    assert dealt.rdd.getNumPartitions() == 5
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, rows.collect()))
