"""Profile sweeps, innovations, last states and accuracy figures against the brute-force filter."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute_filter import run_track
from sigmatrack.config import FilterConfig
from sigmatrack.operators import tracking as TR
from sigmatrack.plans import tracking as jobs
from test_track import assert_close, brute_by_track, circle_track, collect_estimates, edge_tracks, readings_df

TRUTH = "struct<px: double, py: double, vx: double, vy: double>"


def made_up_tracks():
    rows = []
    for i, sensors in enumerate(("LR", "RL", "L", "R", "RRL")):
        rows += circle_track(50 + i, 20 + 7 * i, 100_000, 12.0 + i, 0.2 + 0.05 * i, sensors=sensors, noise=0.1)
    return rows


def settings(n):
    return [FilterConfig(std_a=0.3 + 0.1 * i, lidar_std_px=0.1 + 0.01 * i) for i in range(n)]


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("n", [1, 3, TR.PROFILE_BLOCK + 3])
def test_sweep_equals_each_profile_alone(spark, small_batches, n):
    df = readings_df(spark, made_up_tracks())
    configs = settings(n)
    swept = TR.track(df, sweep=configs).collect()
    assert len(swept) == n * df.count()
    for at in {0, n // 2, n - 1}:
        alone = {(r["track_id"], r["seq"]): (r["px"], r["yaw"], r["cov"]) for r in TR.track(df, config=configs[at]).collect()}
        assert {(r["track_id"], r["seq"]): (r["px"], r["yaw"], r["cov"]) for r in swept if r["profile"] == at} == alone


def test_innovations_match_brute_filter(spark, small_batches):
    rows = made_up_tracks()
    got = {(r["track_id"], r["seq"]): r["nis"] for r in TR.track(readings_df(spark, rows), nis=True, cov=False).collect()}
    for track in {r[0] for r in rows}:
        own, want = [r for r in rows if r[0] == track], []
        run_track([(r[2], r[3], r[4]) for r in own], nis=want)
        assert got[(track, own[0][1])] is None and want[0] is None
        for r, value in zip(own[1:], want[1:]):
            assert math.isclose(got[(track, r[1])], value, rel_tol=1e-6, abs_tol=1e-9)


def test_last_states_are_those_after_the_last_reading(spark, small_batches):
    df = readings_df(spark, edge_tracks() + made_up_tracks())
    want = {r["track_id"]: r for r in TR.final_states(TR.track(df)).collect()}
    got = TR.last_states(df).collect()
    assert len(got) == len(want)
    assert all(r == want[r["track_id"]] for r in got)


@pytest.fixture
def folder(spark, scratch_dir):
    """Readings of circling objects with their true paths, and two noise profiles."""
    rows = readings_df(spark, made_up_tracks())
    t = F.col("seq") * 0.1
    radius, turn = F.col("track_id") - 38.0, 0.2 + 0.05 * (F.col("track_id") - 50)
    truth = [radius * F.cos(turn * t), radius * F.sin(turn * t), -radius * turn * F.sin(turn * t), radius * turn * F.cos(turn * t)]
    truth = F.struct(*[c.alias(n) for c, n in zip(truth, ("px", "py", "vx", "vy"))])
    rows = rows.withColumn("ground_truth", F.when(F.col("seq") % 3 != 0, truth).cast(TRUTH))
    rows.write.parquet(f"{scratch_dir}/readings.parquet")
    names = ("std_a", "std_yawdd", "lidar_std_px", "lidar_std_py", "radar_std_rho", "radar_std_phi", "radar_std_rho_dot", "yaw_rate_threshold")
    profiles = [
        (i, f"own{i}", *[float(getattr(c, n)) for n in names], [float(v) for v in c.init_cov_diag])
        for i, c in ((4, FilterConfig()), (9, settings(3)[2]))
    ]
    schema = "profile_id bigint, name string, " + ", ".join(f"{n} double" for n in names) + ", init_cov_diag array<double>"
    spark.createDataFrame(profiles, schema).write.parquet(f"{scratch_dir}/filter_profiles.parquet")
    return scratch_dir


def rms(pairs):
    return math.sqrt(np.mean([(a - b) ** 2 for a, b in pairs]))


def with_truth(spark, folder):
    rows = spark.read.parquet(f"{folder}/readings.parquet").where("ground_truth is not null").collect()
    return {(r["track_id"], r["seq"]): r["ground_truth"] for r in rows}


def test_accuracy_jobs_match_brute_filter(spark, folder):
    truth = with_truth(spark, folder)
    rows = made_up_tracks()
    modes = {"fused": rows, "lidar": [r for r in rows if r[2] == "L"], "radar": [r for r in rows if r[2] == "R"]}
    found = {(r["track_id"], r["mode"]): r for r in jobs.sensor_ablation_rmse_job(spark, folder).collect()}
    expected = set()
    for mode, own in modes.items():
        states = brute_by_track(own)
        for track in {r[0] for r in own}:
            keys = [k for k in states if k[0] == track and k in truth]
            expected.add((track, mode))
            assert found[(track, mode)]["n"] == len(keys)
            for i, axis in enumerate(("px", "py")):
                want = rms((states[k][0][i], truth[k][axis]) for k in keys)
                assert math.isclose(found[(track, mode)][f"rmse_{axis}"], want, rel_tol=1e-6)
    assert set(found) == expected
    states = brute_by_track(rows)
    for r in jobs.track_accuracy_rmse_job(spark, folder).collect():
        keys = [k for k in states if k[0] == r["track_id"] and k in truth]
        assert r["n_pos"] == r["n_vel"] == len(keys)
        assert math.isclose(r["rmse_px"], found[(r["track_id"], "fused")]["rmse_px"], rel_tol=1e-12)
        want = rms((states[k][0][2] * math.cos(states[k][0][3]), truth[k]["vx"]) for k in keys)
        assert math.isclose(r["rmse_vx"], want, rel_tol=1e-6)
    pooled = jobs.overall_accuracy_job(spark, folder).first()
    assert pooled["n_pos"] == len(truth)
    assert math.isclose(pooled["est_rmse_py"], rms((states[k][0][1], truth[k]["py"]) for k in truth), rel_tol=1e-6)


def test_noise_settings_report(spark, folder):
    found = {(r["profile_id"], r["sensor_type"]): r for r in jobs.filter_consistency_nis_job(spark, folder).collect()}
    assert {(k[0], r["name"]) for k, r in found.items()} == {(4, "own4"), (9, "own9")}
    rows, far = made_up_tracks(), {"L": [], "R": []}
    for track in {r[0] for r in rows}:
        own, nis = [r for r in rows if r[0] == track], []
        run_track([(r[2], r[3], r[4]) for r in own], nis=nis)
        for r, value in zip(own[1:], nis[1:]):
            far[r[2]].append(value > {"L": 5.991464547107979, "R": 7.814727903251179}[r[2]])
    for sensor, above in far.items():
        assert found[(4, sensor)]["n"] == len(above)
        assert math.isclose(found[(4, sensor)]["share_above"], np.mean(above), abs_tol=1e-12)


@pytest.mark.parametrize("sensor, job", [("L", jobs.lidar_only_tracking_job), ("R", jobs.radar_only_tracking_job)])
def test_tracking_from_one_sensor_matches_brute_filter(spark, folder, sensor, job):
    got = collect_estimates(job(spark, folder))
    want = brute_by_track([r for r in made_up_tracks() if r[2] == sensor])
    assert got.keys() == want.keys()
    for key, (x, cov) in want.items():
        assert_close(got[key][0], x)
        assert_close(got[key][1], cov.reshape(-1))
