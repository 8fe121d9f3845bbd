"""The replays' estimates against the brute-force filter run on their valid lines."""

import numpy as np

from folders import tables
from brute_filter import run_track
from sigmatrack.operators.parse import parse_measurements
from sigmatrack.streaming import recording_catalog

SMALL = tables("sf0.001")


def cut_short(spark):
    """Two made-up recordings, the first of which ends within a timestamp, 46 years before the line above it."""
    line = lambda i: f"R\t44.1\t-1.01{i}\t0.85\t{1_772_474_000_000_000 + i * 50_000}\t23\t-37\t1\t0"
    rows = [(path, i, line(i)) for path in ("/a.tsv", "/b.tsv") for i in range(1, 9)]
    rows[7] = ("/a.tsv", 8, line(8)[:27])
    return spark.createDataFrame(rows, "path string, line_no bigint, value string")


def _check_against_brute_force(valid_rows, report_rows, key_of, order_of, report_key):
    by_track = {}
    for r in valid_rows:
        by_track.setdefault(key_of(r), []).append(r)
    want = {}
    for rows in by_track.values():
        rows.sort(key=order_of)
        res = run_track([(r["sensor_type"], r["timestamp_us"], tuple(r["raw_measurements"])) for r in rows])
        for r, (x, _) in zip(rows, res):
            want[report_key(r)] = (key_of(r), x)
    got = {report_key(r): r for r in report_rows}
    assert got.keys() == want.keys()
    rels = {}
    for k, (track, x) in want.items():
        g = got[k]
        est = np.array([g["px"], g["py"], g["vel"], g["yaw"], g["yaw_rate"]])
        rels.setdefault(track, []).append((k, float(np.max(np.abs(est - x) / np.maximum(np.abs(x), 1.0)))))
    agreeing = 0
    for track, items in rels.items():
        items.sort(key=lambda t: t[0])
        values = np.array([v for _, v in items])
        noisy = np.flatnonzero(values > 1e-9)
        if noisy.size:
            assert values[noisy[0]] < 1e-6, (track, items[noisy[0]])
        agreeing += values.max() <= 1e-6
    assert agreeing >= 0.9 * len(rels)


def test_a_log_cut_short_within_a_timestamp_is_catalogued(spark, scratch_dir):
    cut_short(spark).repartition(3).write.parquet(f"{scratch_dir}/sensor_logs.parquet")
    got = {r.path: (r.n_radar, r.n_truth, r.first_ts_us) for r in recording_catalog.recording_catalog_stream_job(spark, scratch_dir).collect()}
    assert got == {"/a.tsv": (8, 7, 17_724_740), "/b.tsv": (8, 8, 1_772_474_000_050_000)}
