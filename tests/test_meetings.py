"""Objects that met, against all pairs."""

import math
from collections import defaultdict

import numpy as np
import pytest

from folders import tables
from sigmatrack.operators import meetings as M
from sigmatrack.plans.trajectories import objects_that_met_job, positions_on_clock


def all_pairs(rows, within):
    near, by_time = defaultdict(list), defaultdict(list)
    for t, at, x, y in rows:
        by_time[at].append((t, x, y))
    for at, there in by_time.items():
        for a, ax, ay in there:
            for b, bx, by in there:
                far = math.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))
                if a < b and far <= within:
                    near[a, b].append((far, at))
    return {k: (len(v), min(a for _, a in v), max(a for _, a in v), min(v)) for k, v in near.items()}


def found(df):
    return {(r.track_a, r.track_b): (r.seconds, r.first_time_us, r.last_time_us, (r.min_distance, r.closest_time_us)) for r in df.collect()}


@pytest.mark.parametrize("share", [1000, 3])
def test_meetings_equal_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(M, "SHARE", share)
    rng = np.random.default_rng(2)
    rows = [(t, at, float(x), float(y)) for at in range(4) for t, (x, y) in enumerate(rng.uniform(-60, 60, (80, 2)))]
    rows += [(100 + t, 2, 5.0 + t / 100, -5.0) for t in range(40)]  # a crowd
    rows += [(200, 0, 300.0, 0.0), (201, 0, 310.0, 0.0), (202, 0, 310.0, 0.0), (203, 1, 300.0, 0.0), (204, 0, 1e200, 0.0), (205, 0, -1e200, math.inf), (206, 0, 1e200, 0.0)]
    got = found(M.meetings(spark.createDataFrame(rows, "track_id bigint, time_us bigint, px double, py double"), 10.0))
    assert got == all_pairs(rows, 10.0) and got[200, 201] == (1, 0, 0, (10.0, 0)) and (200, 203) not in got


def test_objects_that_met(spark):
    folder = tables("sf0.01")
    rows = positions_on_clock(spark.read.parquet(f"{folder}/readings.parquet")).select("track_id", "time_us", "px", "py").collect()
    assert found(objects_that_met_job(spark, folder)) == all_pairs(map(tuple, rows), 10.0)
