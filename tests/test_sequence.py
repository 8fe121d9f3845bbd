"""The range-partitioned previous-row operator against a brute-force previous row."""

import numpy as np
import pytest

from sigmatrack.operators.sequence import with_previous


def make_rows(seed):
    rng = np.random.default_rng(seed)
    rows = []
    # one hot key holding most rows, many small keys, some copies and a null key
    for s in rng.choice(100000, size=3000, replace=False):
        rows.append((7, int(s), int(rng.integers(0, 1e6))))
    for k in range(40):
        for s in rng.choice(1000, size=int(rng.integers(1, 30)), replace=False):
            rows.append((1000 + k, int(s), int(rng.integers(0, 1e6))))
    rows += rows[:50]
    rows += [(None, 3, 10), (None, 1, 5)]
    return rows


@pytest.mark.parametrize("parts", [1, 7, 31])
def test_previous_matches_brute_force(spark, scratch_dir, parts):
    rows = make_rows(parts)
    df = spark.createDataFrame(rows, "k bigint, seq bigint, ts bigint")
    got = with_previous(df, "k", "seq", ["seq", "ts"], f"{scratch_dir}/p{parts}", num_partitions=parts).collect()
    by_key = {}
    for k, s, t in set(rows):
        by_key.setdefault(k, []).append((s, t))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for i, (s, t) in enumerate(items):
            want[(k, s)] = (None, None) if i == 0 else items[i - 1]
    assert len(got) == len(want)
    for r in got:
        assert (r["prev_seq"], r["prev_ts"]) == want[(r["k"], r["seq"])], r
