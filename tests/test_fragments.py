"""Broken tracks joined again, against all pairs and the plain filter."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from brute_filter import run_track

from folders import tables
from sigmatrack.config import FilterConfig
from sigmatrack.operators import fragments
from sigmatrack.operators.fragments import best_matches, join_fragments

SCHEMA = "track_id bigint, part bigint, seq bigint, sensor_type string, timestamp_us bigint, raw_measurements array<double>"


def all_pairs(rows, within_us=5_000_000):
    """{track: (first of its object, misfit)} by trying every pair."""
    tracks = {}
    for t, part, *reading in sorted(set((*r[:5], tuple(r[5])) for r in rows)):
        tracks.setdefault((t, part), []).append(reading)
    ends = {k: run_track([r[1:] for r in own])[-1] for k, own in tracks.items()}
    times = {k: [r[2] for r in own] for k, own in tracks.items()}
    links = []
    for a, (x, P) in ends.items():
        for b, own in tracks.items():
            if min(times[b]) > max(times[a]) and times[b][0] - times[a][-1] <= within_us:
                nis = []
                run_track([own[0][1:]], start=(x, P, times[a][-1]), nis=nis)
                misfit = nis[0] / (9.21034 if own[0][1] == "L" else 11.34487)
                if misfit <= 1:
                    links.append((misfit, a, b))
    before, followed = {}, set()
    for misfit, a, b in sorted(links):
        if a not in followed and b not in before:
            before[b] = (a, misfit)
            followed.add(a)
    out = {}
    for k in tracks:
        head = k
        while head in before:
            head = before[head][0]
        out[k] = (*head, before[k][1] if k in before else None)
    return out, len(links)


def check(spark, rows):
    want, links = all_pairs(rows)
    got = join_fragments(spark.createDataFrame(rows, SCHEMA), ["track_id", "part"]).collect()
    assert len(got) == len(want)
    for r in got:
        head, misfit = want[r.track_id, r.part][:2], want[r.track_id, r.part][2]
        assert (r.object_track_id, r.object_part) == head
        assert r.misfit == (misfit if misfit is None else pytest.approx(misfit, rel=1e-5, abs=1e-9))
    return want, links


def test_recorded_tracks_cut_in_parts(spark):
    readings = spark.read.parquet(f"{tables('sf0.01')}/readings.parquet").where("track_id % 3 = 0").orderBy("track_id", "seq").dropDuplicates(["track_id", "seq"])
    place, rows = {}, []
    for r in sorted(readings.collect(), key=lambda r: (r.track_id, r.seq)):
        n = place[r.track_id] = place.get(r.track_id, -1) + 1
        rows.append((r.track_id, n // 20, r.seq, r.sensor_type, r.timestamp_us, r.raw_measurements))
    want, _ = check(spark, rows)
    joined = [k for k, v in want.items() if v[2] is not None]
    assert len(joined) > len(want) / 3 and any(want[k][0] == k[0] for k in joined)


def test_crowd_of_short_tracks(spark):
    """Made-up readings of many objects near the origin, where bearings jump and forecasts are wide."""
    rng = np.random.default_rng(4)
    rows = []
    for t in range(120):
        at, (x, y), (vx, vy) = int(rng.integers(0, 12_000_000)), rng.uniform(-40, 40, 2), rng.normal(size=2) * 4
        for seq in range(int(rng.integers(1, 9))):
            x, y, at = x + vx * 0.1, y + vy * 0.1, at + 100_000
            radar = rng.random() < 0.5
            z = [float(np.hypot(x, y)), float(np.arctan2(y, x)), float((x * vx + y * vy) / np.hypot(x, y))] if radar else [float(x), float(y)]
            rows.append((t, 0, seq, "R" if radar else "L", at, z))
    rows += rows[:5]  # repeated readings
    want, links = check(spark, rows)
    assert links > len(want)  # more than can be taken


def test_no_tracks(spark):
    assert join_fragments(spark.createDataFrame([], SCHEMA), ["track_id", "part"]).isEmpty()


def test_smallest_misfit_first(spark):
    links = [(1, 5, 0.3), (1, 6, 0.2), (2, 6, 0.1), (2, 5, 0.4), (3, 7, 0.5), (4, 7, 0.5), (4, 8, 0.5), (3, 8, 0.9)]
    got = best_matches(spark.createDataFrame(links, "a bigint, b bigint, misfit double")).collect()
    assert sorted(map(tuple, got)) == [(1, 5, 0.3), (2, 6, 0.1), (3, 7, 0.5), (4, 8, 0.5)]


class OneBatch:
    """Stands for a table whose rows reach a task in one Arrow batch."""

    def __init__(self, batch):
        self.batch = batch

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return list(run([self.batch]))


def test_memory_of_the_search_does_not_follow_the_batch():
    params = np.array([FilterConfig().as_vector()])
    cov = np.eye(5).reshape(-1).tolist()

    def searched(n):
        rows = {"a": range(n), "last_us": [i * 1000 for i in range(n)], "x": [[i % 90, 1.0, 2.0, 0.1, 0.01] for i in range(n)], "cov": [cov] * n}
        table = OneBatch(pa.RecordBatch.from_pydict({k: list(v) for k, v in rows.items()}))
        tracemalloc.start()
        try:
            return fragments._searched(table, 5_000_000, params), tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    found, most = searched(4000)
    assert most < 150
    assert {a for batch in found for a in batch.column("a").to_pylist()} == set(range(4000))
