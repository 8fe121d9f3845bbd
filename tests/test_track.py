"""The tracker against the brute-force filter, hand-derived cases and its own invariants."""

import math
import sys
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from folders import tables
from brute_filter import run_track
from sigmatrack.config import FilterConfig
from sigmatrack.operators import tracking as TR
from sigmatrack.operators import _ukf

SCHEMA = "track_id bigint, seq bigint, sensor_type string, timestamp_us bigint, raw_measurements array<double>"
T0 = 1_700_000_000_000_000


def readings_df(spark, rows):
    return spark.createDataFrame([(t, s, st, ts, [float(v) for v in z]) for t, s, st, ts, z in rows], SCHEMA)


def circle_track(track_id, n, dt_us, radius, omega, start_seq=0, sensors="LR", centre=(0.0, 0.0), noise=0.0):
    rng = np.random.default_rng(track_id)
    rows = []
    for k in range(n):
        t = k * dt_us / 1e6
        ang = omega * t
        px = centre[0] + radius * math.cos(ang)
        py = centre[1] + radius * math.sin(ang)
        v = radius * omega
        vx, vy = -v * math.sin(ang), v * math.cos(ang)
        s = sensors[k % len(sensors)]
        if s == "L":
            z = (px + noise * rng.normal(), py + noise * rng.normal())
        else:
            r = math.hypot(px, py)
            z = (r, math.atan2(py, px), (px * vx + py * vy) / r)
        rows.append((track_id, start_seq + k, s, T0 + k * dt_us, z))
    return rows


def edge_tracks():
    rows = []
    rows += [(1, 0, "L", T0, (1.0, 2.0))]  # one lidar reading
    rows += [(2, 5, "R", T0, (2.0, 0.5, 1.0))]  # one radar reading
    rows += circle_track(3, 30, 100_000, 20.0, 0.2, sensors="L", noise=0.1)  # lidar only
    rows += circle_track(4, 30, 100_000, 20.0, 0.2, sensors="R")  # radar only
    # tied timestamps in both orders
    rows += [(5, 0, "L", T0, (10.0, 1.0)), (5, 1, "R", T0, (10.05, 0.1, 0.0)),
             (5, 2, "R", T0 + 100_000, (10.1, 0.1, 0.5)), (5, 3, "L", T0 + 100_000, (10.0, 1.1))]
    # a timestamp that goes backwards
    rows += [(6, 0, "L", T0, (5.0, 5.0)), (6, 1, "L", T0 + 200_000, (5.2, 5.1)),
             (6, 2, "R", T0 + 100_000, (7.2, 0.78, 1.0)), (6, 3, "L", T0 + 300_000, (5.3, 5.2))]
    # heading along y, then a 10 s gap before a lidar reading (the py spread is folded)
    rows += [(7, k, "L" if k % 2 == 0 else "R", T0 + k * 100_000,
              (0.0, 2.0 * k * 0.1) if k % 2 == 0 else (max(2.0 * k * 0.1, 0.01), math.pi / 2, 2.0)) for k in range(1, 11)]
    rows += [(7, 11, "L", T0 + 11_000_000, (0.0, 22.0))]
    # a target behind the sensor crossing the negative x axis (bearing jumps near +-pi)
    rows += [(8, k, "R" if k % 2 else "L", T0 + k * 100_000,
              (math.hypot(-20.0, 1.0 - 0.1 * k), math.atan2(1.0 - 0.1 * k, -20.0), 0.0) if k % 2
              else (-20.0, 1.0 - 0.1 * k)) for k in range(20)]
    # several full circles at a high yaw rate
    rows += circle_track(9, 120, 100_000, 5.0, 1.5, centre=(30.0, 0.0))
    # a zero reading at the origin
    rows += [(10, 0, "L", T0, (0.0, 0.0)), (10, 1, "R", T0, (0.0, 0.0, 0.0))]
    # exact copies of readings
    rows += [(11, 0, "L", T0, (3.0, 4.0)), (11, 1, "R", T0 + 50_000, (5.0, 0.93, 0.2)),
             (11, 1, "R", T0 + 50_000, (5.0, 0.93, 0.2)), (11, 2, "L", T0 + 100_000, (3.1, 4.0))]
    return rows


def brute_by_track(rows, order=lambda r: r[1], **cfg):
    by = {}
    for r in rows:
        by.setdefault(r[0], {})[r[1]] = r
    out = {}
    for tid, recs in by.items():
        ordered = sorted(recs.values(), key=order)
        res = run_track([(r[2], r[3], r[4]) for r in ordered], **cfg)
        for r, (x, P) in zip(ordered, res):
            out[(tid, r[1])] = (x, P)
    return out


def assert_close(got, want, rel=1e-6):
    got, want = np.asarray(got, float), np.asarray(want, float)
    scale = np.maximum(np.abs(want), 1.0)
    assert np.all(np.abs(got - want) <= rel * scale), (got, want)


def collect_estimates(df):
    return {(r["track_id"], r["seq"]): (np.array([r["px"], r["py"], r["vel"], r["yaw"], r["yaw_rate"]]), np.array(r["cov"]))
            for r in df.collect()}


def test_hand_derived_cases():
    p = np.array([FilterConfig().as_vector()])
    x, P = _ukf.init_state(np.array([False]), np.array([[0.0, 0.0, np.nan]]), p)
    x3, P3 = _ukf.step(x, P, np.array([0.0]), np.array([False]), np.array([[1.0, 2.0, np.nan]]), p)
    assert_close(x3[0], [0.977995, 1.955990, 0, 0, 0], 1e-6)
    assert_close(np.diag(P3[0]), [0.022005, 0.022005, 1, 1, 1], 1e-5)
    _, xp, Pp, _ = _ukf.predict(np.zeros((1, 5)), np.eye(5)[None], np.array([1.0]), p)
    assert_close(np.diag(Pp[0]), [2.050625, 1, 1.2025, 2.075625, 1.3025])
    assert abs(Pp[0, 0, 2] - 1.10125) < 1e-9 and abs(Pp[0, 3, 4] - 1.15125) < 1e-9
    x5, P5 = _ukf.step(x, P, np.array([1.0]), np.array([False]), np.array([[1.0, 2.0, np.nan]]), p)
    assert_close(x5[0], [0.989147, 1.955990, 0.531203, 0, 0], 1e-6)
    # G6: the zero-range radar reading; the bearing offset pi wraps to -pi
    x6, P6 = _ukf.step(x, P, np.array([0.0]), np.array([True]), np.array([[0.0, 0.0, 0.0]]), p)
    assert_close(x6[0], [-0.447882, -0.447882, 0, 0, 0], 1e-6)
    assert abs(P6[0, 0, 0] - 0.603588) < 1e-6 and abs(P6[0, 0, 1] + 0.396412) < 1e-6
    xr, _ = _ukf.init_state(np.array([True]), np.array([[2.0, 0.5, 1.0]]), p)
    assert_close(xr[0], [1.755165, 0.958851, 1, 0.5, 0], 1e-6)


def test_wrap_maps_pi_to_minus_pi():
    assert _ukf.wrap_angle(np.array([math.pi]))[0] == -math.pi
    assert abs(_ukf.wrap_angle(np.array([3 * math.pi / 2]))[0] + math.pi / 2) < 1e-12


def test_track_matches_brute_filter_on_edge_cases(spark):
    rows = edge_tracks()
    got = collect_estimates(TR.track(readings_df(spark, rows)))
    want = brute_by_track(rows)
    assert set(got) == set(want)
    for k, (x, P) in want.items():
        assert_close(got[k][0], x)
        assert_close(got[k][1], P.reshape(-1))


def test_track_independent_of_partitions_and_input_order(spark):
    rows = edge_tracks()
    base = collect_estimates(TR.track(readings_df(spark, rows)))
    shuffled = readings_df(spark, list(reversed(rows))).repartition(5)
    for parts in (1, 3, 16):
        other = collect_estimates(TR.track(shuffled, num_partitions=parts))
        assert other.keys() == base.keys()
        for k in base:
            assert np.array_equal(other[k][0], base[k][0]) and np.array_equal(other[k][1], base[k][1])


def test_track_across_small_arrow_batches(spark):
    rows = edge_tracks()
    base = collect_estimates(TR.track(readings_df(spark, rows)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        small = collect_estimates(TR.track(readings_df(spark, rows), num_partitions=2))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for k in base:
        assert np.array_equal(small[k][0], base[k][0])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_track_on_sample_readings_matches_brute_filter(spark, scale):
    """Every track agrees with the brute-force filter until rounding-level noise first appears.

    Tracks near the turning threshold or an angle wrap amplify last-bit
    differences between any two implementations (here: explicit factor and
    inverse against LAPACK's), so after the first difference a track may
    drift; that first difference must stay within the 1e-6 tolerance (a logic
    error would show as a jump).
    """
    r = spark.read.parquet(f"{tables(scale)}/readings.parquet")
    rows = [(x.track_id, x.seq, x.sensor_type, x.timestamp_us, tuple(x.raw_measurements)) for x in r.collect()]
    got = collect_estimates(TR.track(r.select("track_id", "seq", "sensor_type", "timestamp_us", "raw_measurements")))
    want = brute_by_track(rows)
    assert set(got) == set(want)
    by_track = {}
    for (tid, seq) in sorted(want):
        x = want[(tid, seq)][0]
        rel = np.max(np.abs(got[(tid, seq)][0] - x) / np.maximum(np.abs(x), 1.0))
        by_track.setdefault(tid, []).append(rel)
    agreeing = 0
    for tid, rels in by_track.items():
        rels = np.array(rels)
        noisy = np.flatnonzero(rels > 1e-9)
        if noisy.size:
            assert rels[noisy[0]] < 1e-6, (tid, noisy[0], rels[noisy[0]])
        if rels.max() <= 1e-6:
            agreeing += 1
    assert agreeing >= 0.9 * len(by_track)


def test_event_time_order(spark):
    rows = edge_tracks()
    got = collect_estimates(TR.track(readings_df(spark, rows), order_by=("timestamp_us", "sensor_type", "seq")))
    want = brute_by_track(rows, order=lambda r: (r[3], r[2], r[1]))
    for k, (x, _) in want.items():
        assert_close(got[k][0], x)


def test_profile_settings_and_sweep(spark):
    rows = circle_track(21, 40, 100_000, 15.0, 0.3) + circle_track(22, 25, 50_000, 8.0, -0.5, sensors="RRL")
    cfg = FilterConfig(std_a=1.5, std_yawdd=0.6, lidar_std_px=0.2, lidar_std_py=0.1, radar_std_rho=0.5,
                       radar_std_phi=0.05, radar_std_rho_dot=0.4, yaw_rate_threshold=0.01,
                       init_cov_diag=(1, 1, 4, 1, 1))
    kw = dict(std_a=1.5, std_yawdd=0.6, lidar_std=(0.2, 0.1), radar_std=(0.5, 0.05, 0.4), threshold=0.01,
              init_diag=(1, 1, 4, 1, 1))
    want = brute_by_track(rows, **kw)
    got = collect_estimates(TR.track(readings_df(spark, rows), config=cfg))
    for k, (x, _) in want.items():
        assert_close(got[k][0], x)
    # two profiles in one pass give the same as each alone
    swept = readings_df(spark, rows).withColumn("profile_id", F.explode(F.array(F.lit(1), F.lit(2))))
    both = TR.track(swept, key=("profile_id", "track_id"), profiles={1: FilterConfig(), 2: cfg},
                    profile_col="profile_id").collect()
    fanned = TR.track(readings_df(spark, rows), key=("profile_id", "track_id"), profiles={1: FilterConfig(), 2: cfg},
                      profile_col="profile_id", fan_out=("profile_id", F.array(F.lit(1), F.lit(2)))).collect()
    by_key = {(r["profile_id"], r["track_id"], r["seq"]): (r["px"], r["cov"]) for r in both}
    assert {(r["profile_id"], r["track_id"], r["seq"]): (r["px"], r["cov"]) for r in fanned} == by_key
    default = brute_by_track(rows)
    for r in both:
        ref = default if r["profile_id"] == 1 else want
        assert_close([r["px"], r["py"], r["vel"]], ref[(r["track_id"], r["seq"])][0][:3])


def test_resume_from_saved_states(spark):
    rows = circle_track(31, 20, 100_000, 10.0, 0.4) + circle_track(32, 10, 100_000, 12.0, 0.1)
    full = brute_by_track(rows)
    x9, P9 = full[(31, 9)]
    states = spark.createDataFrame(
        [(31, 9, T0 + 9 * 100_000, [float(v) for v in x9], [float(v) for v in P9.reshape(-1)])],
        "track_id bigint, seq bigint, timestamp_us bigint, x array<double>, cov array<double>")
    got = collect_estimates(TR.track(readings_df(spark, rows), initial_states=states, resume_col="seq"))
    assert all(not (k[0] == 31 and k[1] <= 9) for k in got)
    for k, (x, _) in full.items():
        if k[0] == 32 or k[1] > 9:
            assert_close(got[k][0], x)


def test_turning_threshold_edges(spark):
    # yaw rates just under, at and over the threshold, from saved states
    seeds = [(41 + i, 0, T0, [0.0, 0.0, 5.0, 0.3, w], [float(v) for v in np.eye(5).reshape(-1) * 0.5])
             for i, w in enumerate((0.000999, 0.001, 0.001001, -0.001001))]
    states = spark.createDataFrame(seeds, "track_id bigint, seq bigint, timestamp_us bigint, x array<double>, cov array<double>")
    rows = [(41 + i, 1, "L", T0 + 500_000, (2.4, 0.8)) for i in range(4)]
    got = collect_estimates(TR.track(readings_df(spark, rows), initial_states=states, resume_col="seq"))
    for i, (_, _, ts, x, cov) in enumerate(seeds):
        want = run_track([("L", T0 + 500_000, (2.4, 0.8))], start=(x, cov, ts))[0][0]
        assert_close(got[(41 + i, 1)][0], want)


def test_failure_names_the_track(spark):
    bad = spark.createDataFrame(
        [(77, 0, T0, [0.0] * 5, [0.0] * 25)],
        "track_id bigint, seq bigint, timestamp_us bigint, x array<double>, cov array<double>")
    rows = [(77, 1, "L", T0 + 100_000, (1.0, 1.0))]
    with pytest.raises(Exception, match="77"):
        TR.track(readings_df(spark, rows), initial_states=bad, resume_col="seq").collect()


def test_predict_and_updates_match_brute_filter(spark):
    x = [1.0, 2.0, 3.0, 0.4, 0.2]
    P = [float(v) for v in (np.eye(5) * 0.3 + 0.01).reshape(-1)]
    states = spark.createDataFrame([(1, 3, T0, x, P), (2, 4, T0, x, P), (3, 9, T0, x, P)],
                                   "track_id bigint, seq bigint, timestamp_us bigint, x array<double>, cov array<double>")
    pred = TR.predict_tracks(states, dt=1.5).collect()
    _, xm, Pm = __import__("brute_filter").predict(np.array(x), np.array(P).reshape(5, 5), 1.5)
    for r in pred:
        assert_close(r["x"], xm)
        assert_close(r["cov"], Pm.reshape(-1))
        assert r["timestamp_us"] == T0 + 1_500_000
    rd = readings_df(spark, [(1, 2, "L", T0 - 10, (0.0, 0.0)), (1, 5, "L", T0 + 200_000, (1.5, 2.3)),
                             (1, 7, "R", T0 + 300_000, (3.0, 1.0, 2.0)), (2, 6, "R", T0 + 100_000, (2.5, 1.1, 2.5))])
    lid = {r["track_id"]: r for r in TR.update_lidar(states, rd).collect()}
    rad = {r["track_id"]: r for r in TR.update_radar(states, rd).collect()}
    want1 = run_track([("L", T0 + 200_000, (1.5, 2.3))], start=(x, P, T0))[0][0]
    want2 = run_track([("R", T0 + 100_000, (2.5, 1.1, 2.5))], start=(x, P, T0))[0][0]
    assert lid[1]["updated"] and lid[1]["seq"] == 5 and lid[1]["timestamp_us"] == T0 + 200_000
    assert_close(lid[1]["x"], want1)
    assert not lid[2]["updated"] and lid[2]["x"] == x and lid[2]["seq"] == 4
    assert not lid[3]["updated"] and not rad[3]["updated"] and not rad[1]["updated"]
    assert rad[2]["updated"] and rad[2]["seq"] == 6
    assert_close(rad[2]["x"], want2)


def test_init_tracks_and_time_delta(spark):
    rows = edge_tracks()
    df = readings_df(spark, rows)
    init = {r["track_id"]: r for r in TR.init_tracks(df).collect()}
    for tid in {r[0] for r in rows}:
        first = min((r for r in rows if r[0] == tid), key=lambda r: r[1])
        x, P = run_track([(first[2], first[3], first[4])])[0]
        assert_close(init[tid]["x"], x)
        assert init[tid]["cov"] == list(np.eye(5).reshape(-1))
        assert init[tid]["seq"] == first[1]
    dts = {(r["track_id"], r["seq"]): r["dt_s"] for r in TR.with_time_delta(TR.distinct_readings(df)).collect()}
    assert dts[(6, 2)] == -0.1 and dts[(5, 1)] == 0.0 and dts[(6, 0)] is None


def test_scalar_step_is_bit_identical_to_vector_step():
    rng = np.random.default_rng(3)
    prm = np.array([FilterConfig().as_vector(), FilterConfig(std_a=1.5, yaw_rate_threshold=0.0).as_vector()])
    for trial in range(400):
        x = rng.normal(size=5) * [20, 20, 5, 3, 0.5]
        if trial % 4 == 0:
            x[4] = [0.0, 0.001, -0.001, 0.0009999][trial % 3]
        a = rng.normal(size=(5, 5))
        P = a @ a.T * rng.uniform(0.01, 3) + np.eye(5) * 0.01
        dt = float([0.0, 0.05, 1.0, -0.3, 10.0][trial % 5])
        radar = bool(trial % 2)
        z = rng.normal(size=3) * [20, 3, 3]
        p = prm[trial % 2]
        xs = np.stack([x, x * 0.5])
        Ps = np.stack([P, P * 2])
        xv, Pv = _ukf.step(xs, Ps, np.array([dt, dt]), np.array([radar, not radar]), np.stack([z, z]), np.stack([p, p]))
        x1, P1 = _ukf.step_one(x.tolist(), P.reshape(-1).tolist(), dt, radar, z.tolist(), p.tolist())
        assert np.array_equal(xv[0], np.array(x1)) and np.array_equal(Pv[0].reshape(-1), np.array(P1))


def test_many_tracks_are_advanced_in_parts_with_the_bits_of_one():
    rng = np.random.default_rng(8)
    for n in (1, 2, 24, 25, 129, 5000):
        a = rng.normal(size=(n, 5, 5))
        x, P, dt = rng.normal(size=(n, 5)) * [20, 20, 5, 3, 0.5], a @ a.transpose(0, 2, 1) + np.eye(5) * 0.01, rng.uniform(-0.1, 1, n)
        radar, z = rng.random(n) < 0.5, rng.normal(size=(n, 3)) * [20, 3, 3]
        prm = np.tile(FilterConfig().as_vector(), (n, 1)) * rng.uniform(0.5, 2, (n, 1))
        tracemalloc.start()
        got = _ukf.step(x, P, dt, radar, z, prm)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 4e6  # estimates of 5,000 tracks take 1.2 MB
        for i in range(0, n, 1 + n // 150):
            want = _ukf.step_one(x[i].tolist(), P[i].reshape(-1).tolist(), float(dt[i]), bool(radar[i]), z[i].tolist(), prm[i].tolist())
            assert got[0][i].tolist() == want[0] and got[1][i].reshape(-1).tolist() == want[1]


@pytest.mark.parametrize("radar", [False, True])
def test_step_of_a_single_track_takes_few_lines(radar):
    # A long track is a chain of such steps in one task, so what a step costs bounds the whole job.
    args = ([3.0, 4.0, 5.0, 0.3, 0.2], np.eye(5).reshape(-1).tolist(), 0.05, radar, [3.1, 0.9, 4.0], FilterConfig().as_vector())
    _ukf.step_one(*args)
    ran = []

    def trace(frame, event, arg):
        if frame.f_globals["__name__"] != _ukf.__name__:
            return None
        ran.append(event)
        return trace

    before = sys.gettrace()
    sys.settrace(trace)
    try:
        _ukf.step_one(*args)
    finally:
        sys.settrace(before)
    assert ran.count("line") < 100
