"""Broken tracks put together again.

When an object is lost from view and found later, its readings form two tracks. One
can follow the other if the filter, carried on from the first, would have accepted the
first reading of the second. Which tracks are worth that question is found by a join on
time and place: a track's forecast has a radius outside which no reading can be accepted,
and is looked up in a grid whose cells are as wide as the forecast is unsure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FilterConfig
from ..session import run_dir
from . import _ukf
from .scan import _list_to_matrix
from .tracking import last_states

#: Chi-square bounds that an expected reading exceeds in 1 of 100 cases, for two and three measured values.
LIDAR_BOUND, RADAR_BOUND = 9.21034, 11.34487
#: Cells are 2^level metres wide. At the last level, one cell holds everything.
LEVELS = range(3, 22)
SLOT_US = 1_000_000
#: Rows whose sigma points are in a task's memory together, some 40 KB each.
AT_ONCE = 500


def _reach(x: np.ndarray, P: np.ndarray, lo: np.ndarray, hi: np.ndarray, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(centre, radius for lidar, radius for radar) of where a reading ``lo`` to ``hi`` seconds ahead can be accepted.

    The radii bound how far the filter's sigma points can drift from the central one, and
    from that the spread of the expected reading. They are never too small.
    """
    centre = _ukf.predict(x, P, (lo + hi) / 2, params)[0][:, 0, :2]
    off = _ukf.SPREAD * np.abs(np.linalg.cholesky(P))  # (track, component, point)
    t, speed = hi[:, None], np.abs(x[:, 2])[:, None]
    turned = off[:, 3] * t + (off[:, 4] / 2 + params[:, [_ukf.P_THRESHOLD]]) * t**2
    drift = np.hypot(off[:, 0], off[:, 1]) + off[:, 2] * t + speed * np.minimum(turned, 2 * t)
    if_faster = _ukf.SPREAD * params[:, [_ukf.P_STD_A]] * t**2 / 2
    drift = np.concatenate([drift, if_faster], axis=1)  # each stands for two sigma points, one on either side
    moved = speed[:, 0] * (hi - lo) / 2

    def off_by(d, noise, bound):
        return 2 * _ukf.WI * d.sum(axis=1) + np.sqrt(bound * (2 * _ukf.WI * (d**2).sum(axis=1) + (noise**2).sum(axis=1)))

    lidar = moved + off_by(drift, params[:, _ukf.P_LIDAR], LIDAR_BOUND)
    noise = params[:, _ukf.P_RADAR]
    away = np.hypot(centre[:, 0], centre[:, 1])
    # Bearings jump behind the origin. A forecast that reaches there may expect any bearing.
    clear = np.where(centre[:, 0] < 0, np.abs(centre[:, 1]), away) > drift.max(axis=1) + moved
    angles = np.arcsin(np.minimum(1.0, drift / np.maximum(away - moved, 1e-9)[:, None]))
    bearing = np.where(clear, np.minimum(off_by(angles, noise[:, 1:2], RADAR_BOUND), 2.0), 2.0)
    radar = moved + off_by(drift, noise[:, :1], RADAR_BOUND) + (away + moved) * bearing
    return centre, lidar * 1.000001 + 0.001, radar * 1.000001 + 0.001


def _each(fn, *arrays):
    """Places and results of ``fn`` over rows; rows whose covariance has no factor or inverse are left out."""
    try:
        return np.arange(len(arrays[0])), fn(*arrays)
    except np.linalg.LinAlgError:
        good = [i for i in range(len(arrays[0])) if _ukf.first_failing(fn, 1, *(a[i : i + 1] for a in arrays)) is None]
        return np.array(good, int), fn(*(a[good] for a in arrays)) if good else None


def _pieces(batches):
    """The rows of ``batches``, at most ``AT_ONCE`` together."""
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(start, AT_ONCE)


def _searched(ends: DataFrame, within_us: int, params: np.ndarray) -> DataFrame:
    """(a, slot, sensor_type, level, cx, cy): the cells in which a follower of each track may begin."""
    slots = np.arange(within_us // SLOT_US + 2)

    def cells(x, P, at):
        first = np.repeat(at // SLOT_US, len(slots)) + np.tile(slots, len(at))
        x, P, at = (np.repeat(v, len(slots), axis=0) for v in (x, P, at))
        lo, hi = (np.clip(edge * SLOT_US - at, 0, within_us) / 1e6 for edge in (first, first + 1))
        centre, *radii = _reach(x, P, lo, hi, np.repeat(params, len(x), axis=0))
        out = []
        for sensor, radius in zip("LR", radii):
            known = np.isfinite(radius) & (np.abs(centre) < 1e15).all(axis=1)
            level = np.ceil(np.log2(2 * np.where(known, radius, 1.0)))
            level = np.where(known, np.clip(level, LEVELS[0], LEVELS[-1]), LEVELS[-1]).astype(int)
            whole = level == LEVELS[-1]
            c, r = np.where(whole[:, None], 0.0, centre), np.where(whole, 0.0, radius)
            low, high = (np.floor((c + s * r[:, None]) / np.exp2(level)[:, None]) for s in (-1, 1))
            for right in (0, 1):  # a circle as wide as a cell touches two in each direction at most
                for top in (0, 1):
                    cell = np.where([right, top], high, low)
                    new = ((high > low) | (np.array([right, top]) == 0)).all(axis=1) & (hi > 0)
                    at_row = np.flatnonzero(new)
                    out.append((at_row // len(slots), first[at_row], np.full(len(at_row), sensor), level[at_row], *cell[at_row].T))
        return [np.concatenate(c) for c in zip(*out)]

    def run(batches):
        for batch in _pieces(batches):
            x, P = _list_to_matrix(batch.column("x"), 5), _list_to_matrix(batch.column("cov"), 25).reshape(-1, 5, 5)
            good, found = _each(cells, x, P, batch.column("last_us").to_numpy())
            if found:
                rows, *rest = found
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").take(pa.array(good[rows])), *map(pa.array, rest)], names=["a", "slot", "sensor_type", "level", "cx", "cy"]
                )

    chosen = ends.select("a", "last_us", "x", "cov")
    return chosen.mapInArrow(run, "a bigint, slot bigint, sensor_type string, level bigint, cx double, cy double")


def _misfits(pairs: DataFrame, params: np.ndarray) -> DataFrame:
    """(a, b, misfit) of pairs that hold the state of a and the first reading of b."""

    def far(x, P, dt, radar, z):
        nis = np.empty(len(x))
        _ukf.step(x, P, dt, radar, z, np.repeat(params, len(x), axis=0), nis)
        return nis / np.where(radar, RADAR_BOUND, LIDAR_BOUND)

    def run(batches):
        for batch in _pieces(batches):
            x, P = _list_to_matrix(batch.column("x"), 5), _list_to_matrix(batch.column("cov"), 25).reshape(-1, 5, 5)
            dt = (batch.column("first_us").to_numpy() - batch.column("last_us").to_numpy()) / 1e6
            radar = batch.column("sensor_type").to_numpy(zero_copy_only=False) == "R"
            good, misfit = _each(far, x, P, dt, radar, _list_to_matrix(batch.column("raw_measurements"), 3))
            if misfit is not None:
                own = [batch.column(c).take(pa.array(good)) for c in "ab"]
                yield pa.RecordBatch.from_arrays([*own, pa.array(misfit)], names=["a", "b", "misfit"])

    return pairs.mapInArrow(run, "a bigint, b bigint, misfit double")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def best_matches(links: DataFrame) -> DataFrame:
    """The (a, b, misfit) kept when links are taken from the smallest misfit up and each a and each b is used once.

    Ties go to the smaller a, then b. Links that are the best of both their ends are
    taken together, so that a few steps do for any number of links.
    """
    taken = []
    edge = F.struct("misfit", "a", "b")
    while True:
        best = [links.groupBy(end).agg(F.min(edge).alias("e")).select("e.*") for end in "ab"]
        chosen = _written(best[0].join(best[1], ["a", "b", "misfit"]), "chosen-links")
        if chosen.isEmpty():
            break
        taken.append(chosen)
        links = _written(links.join(chosen.select("a"), "a", "left_anti").join(chosen.select("b"), "b", "left_anti"), "open-links")
    out = links.limit(0).select("a", "b", "misfit")
    for chosen in taken:
        out = out.unionByName(chosen)
    return out


def _heads(links: DataFrame) -> DataFrame:
    """(b, head): the first of the chain that each b is in. Every step doubles how far back a row looks."""
    at = links.select("b", F.col("a").alias("head"))
    while True:
        back = at.select(F.col("b").alias("head"), F.col("head").alias("further"))
        ahead = _written(at.join(back, "head", "left"), "chains")
        at = ahead.select("b", F.coalesce("further", "head").alias("head"))
        if ahead.where("further is not null").isEmpty():
            return at


def join_fragments(
    measurements: DataFrame, key=("track_id",), order_by: str = "seq", within_s: float = 5.0, config: FilterConfig | None = None
) -> DataFrame:
    """Which track continues which: one row for each track, with the first track of its object.

    Track b can follow track a if all its readings are later than all of a's, its
    first comes at most ``within_s`` seconds after a's last, and the filter, carried on
    from a, finds that reading plausible: its squared distance from the expected one, divided
    by what 99 of 100 true followers stay below, is its ``misfit`` and at most 1. A
    track has one follower and follows one track at most; the smallest misfit goes first,
    ties by the keys of a, then b.

    Returns the key, ``object_<column>`` for each key column, and the misfit to the track
    before, null for an object's first. Repeated readings count once. A track whose covariance
    cannot be factorised has no follower. An empty table gives an empty result.
    """
    key, params = list(key), np.array([(config or DEFAULT_CONFIG).as_vector()])
    reading = F.struct("timestamp_us", "sensor_type", "raw_measurements")
    spans = measurements.groupBy(*key).agg(
        F.min("timestamp_us").alias("from_us"), F.max("timestamp_us").alias("to_us"), F.min_by(reading, order_by).alias("r")
    )
    states = last_states(measurements, key, [order_by], config=config).withColumnRenamed("timestamp_us", "last_us")
    tracks = _written(spans.join(states, key), "fragments")
    tracks = _written(_numbered(tracks, key), "numbered-fragments")

    ends = tracks.select(F.col("n").alias("a"), "to_us", "last_us", "x", "cov")
    starts = tracks.select(F.col("n").alias("b"), "from_us", F.col("r.timestamp_us").alias("first_us"), "r.sensor_type", "r.raw_measurements")
    z = [F.get("raw_measurements", F.lit(i)) for i in (0, 1)]
    radar = F.col("sensor_type") == "R"
    px, py = F.when(radar, z[0] * F.cos(z[1])).otherwise(z[0]), F.when(radar, z[0] * F.sin(z[1])).otherwise(z[1])
    level = F.explode(F.array(*[F.lit(i).cast("bigint") for i in LEVELS])).alias("level")
    places = starts.select("b", "from_us", "first_us", "sensor_type", px.alias("px"), py.alias("py"), level)
    cell = lambda c: F.when(F.col("level") == LEVELS[-1], 0.0).otherwise(F.floor(F.col(c) / F.pow(F.lit(2.0), "level")).cast("double"))
    places = places.select("b", "from_us", "first_us", "sensor_type", "level", F.floor(F.col("first_us") / SLOT_US).alias("slot"), cell("px").alias("cx"), cell("py").alias("cy"))
    within_us = round(within_s * 1e6)
    near = _searched(ends, within_us, params).join(places, ["slot", "sensor_type", "level", "cx", "cy"]).select("a", "b", "from_us", "first_us")
    near = near.join(ends, "a").where((F.col("from_us") > F.col("to_us")) & (F.col("first_us") - F.col("last_us") <= within_us))
    pairs = near.drop("from_us", "first_us").join(starts, "b")
    links = best_matches(_written(_misfits(pairs, params).where("misfit <= 1"), "possible-links"))

    names = tracks.select(F.col("n").alias("head"), *[F.col(c).alias(f"object_{c}") for c in key])
    found = tracks.select("n", *key).join(links.select(F.col("b").alias("n"), "misfit"), "n", "left")
    found = found.join(_heads(links).withColumnRenamed("b", "n"), "n", "left").withColumn("head", F.coalesce("head", "n"))
    return found.join(names, "head").select(*key, *[f"object_{c}" for c in key], "misfit")


def _numbered(tracks: DataFrame, key: list[str]) -> DataFrame:
    """``tracks`` with a number n that rises with the key, without bringing them into one task."""
    # Ranges of keys lie in partitions in order, and so do the numbers given to them.
    return tracks.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("n", F.monotonically_increasing_id())
