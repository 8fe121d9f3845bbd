"""Turn and shift between two sensors, against a search over all turns."""

import math

import numpy as np
from sigmatrack.operators.alignment import align
from sigmatrack.plans.mounting import lidar_radar_alignment_job, simultaneous_positions


def turned(b, yaw):
    return b @ np.array([[math.cos(yaw), math.sin(yaw)], [-math.sin(yaw), math.cos(yaw)]])


def least_gap(a, b, limit=0.2):
    """Smallest mean distance over a grid of turns, each with the best shift for it."""
    best = math.inf
    for yaw in np.linspace(-limit, limit, 81):
        rest = a - turned(b, yaw)
        shift = np.median(rest, axis=0)
        for _ in range(200):
            w = 1 / np.maximum(np.linalg.norm(rest - shift, axis=1), 1e-9)
            shift = (rest * w[:, None]).sum(axis=0) / w.sum()
        best = min(best, np.linalg.norm(rest - shift, axis=1).mean())
    return best


def check(row, a, b):
    a, b = np.array(a), np.array(b)
    gap = np.linalg.norm(a - turned(b, row.yaw) - [row.dx, row.dy], axis=1).mean()
    assert row.n_pairs == len(a) and abs(row.yaw) <= 0.2
    assert math.isclose(row.gap, gap, rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(row.raw_gap, np.linalg.norm(a - b, axis=1).mean(), rel_tol=1e-9)
    least = least_gap(a, b)
    assert row.gap <= max(least * 1.01, least + 0.001)


def test_known_mountings(spark):
    rng = np.random.default_rng(6)
    rows, want = [], {}
    for rig, (yaw, shift, n, wild) in {"a": (0.05, (1, -2), 300, 0), "b": (-0.15, (0, 0), 200, 40), "c": (0.4, (3, 3), 150, 0), "d": (0, (5, 5), 1, 0), "e": (0.1, (1, 1), 2, 0)}.items():
        b = rng.uniform(-50, 50, (n, 2))
        a = turned(b, yaw) + shift + rng.normal(size=(n, 2)) * 0.1
        a[:wild] += rng.uniform(0, 300, (wild, 2))
        want[rig] = a, b
        rows += [(rig, *map(float, (*p, *q))) for p, q in zip(a, b)]
    got = {r.rig: r for r in align(spark.createDataFrame(rows, "rig string, ax double, ay double, bx double, by double"), "rig").collect()}
    assert got.keys() == want.keys()
    for rig, (a, b) in want.items():
        check(got[rig], a, b)
    assert abs(got["a"].yaw - 0.05) < 0.001 and abs(got["b"].yaw + 0.15) < 0.002 and got["c"].yaw == 0.2


def test_pairs_share_file_and_time(spark):
    """Made-up recordings."""
    lines = ["L\t1\t2\t100", "R\t1\t0\t0\t100", "R\t2\t0\t0\t100", "L\t5\t5\t200", "R\t9\t0\t0\t300", "L\tx\t2\t300"]
    paths = ["/x/rig-1/a", "/x/rig-1/b", "/x/rig-2/rig-3/c", "/x/rig-9", "/x/y/d"]
    rows = [(p, i, v) for p in paths for i, v in enumerate(lines if p[-1] in "ab" else [*lines, f"L\t7\t7\t{ord(p[-1])}"], 1)]
    got = simultaneous_positions(spark.createDataFrame(rows, "path string, line_no bigint, value string")).collect()
    assert sorted(map(tuple, got)) == [(r, 1.0, 2.0, b, 0.0) for r in ("rig-1", "rig-2") for b in (1.0, 2.0)]
