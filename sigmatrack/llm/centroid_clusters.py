"""K-means over integer vectors, with Ptolemaic lower bounds in place of most distances.

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives
d(x,c) * d(p,q) >= |d(x,p) * d(c,q) - d(x,q) * d(c,p)|. The pivots are fixed, so
their distances to all vectors are worked out once and kept beside the vectors.
In each round the bounds rule out the centroids that cannot be nearest; the
others are compared by exact integer distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import written

#: Pivots at most, taken from the first centroids.
PIVOTS = 8
#: Larger components are refused: squared distances would not fit a bigint.
LIMIT = 2**27
#: Relative rounding error allowed for in the bounds, far above that of a few double operations.
_SLACK = 1e-12


def _pivot_pairs(start: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, float]]]:
    """Distinct pivots from the first centroids, and neighbouring pairs of them with their distance."""
    pivots = start[np.sort(np.unique(start, axis=0, return_index=True)[1])][:PIVOTS]
    pairs = [(i, (i + 1) % len(pivots)) for i in range(len(pivots))] if len(pivots) > 1 else []
    return pivots, [(i, j, float(np.sqrt(((pivots[i] - pivots[j]) ** 2).sum()))) for i, j in pairs]


def _to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((x - p) ** 2).sum(axis=1) for p in pivots], axis=1).astype(np.float64))


def nearest(x: np.ndarray, away: np.ndarray, centroids: np.ndarray, pivots: np.ndarray, pairs) -> tuple[np.ndarray, np.ndarray, int]:
    """(centroid, squared distance) of each vector, and how many exact distances it took.

    ``away`` holds the vectors' distances to the pivots. Of equally near centroids the first counts.
    """
    n, k = len(x), len(centroids)
    low = np.zeros((n, k))
    own = _to_pivots(centroids, pivots)
    for p, q, apart in pairs:
        a, b = away[:, p, None] * own[None, :, q], away[:, q, None] * own[None, :, p]
        np.maximum(low, (np.abs(a - b) - _SLACK * (a + b)) / apart, out=low)
    low *= low * (1 - _SLACK)
    best = low.argmin(axis=1)
    least = ((x - centroids[best]) ** 2).sum(axis=1)
    exact = n
    for c in range(k):
        rows = np.flatnonzero((low[:, c] <= least * (1 + _SLACK)) & (best != c))
        d = ((x[rows] - centroids[c]) ** 2).sum(axis=1)
        exact += len(rows)
        closer = (d < least[rows]) | ((d == least[rows]) & (c < best[rows]))
        best[rows[closer]], least[rows[closer]] = c, d[closer]
    return best, least, exact


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def clusters(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0, seed: int = 1,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector that can be used.

    Vectors of ``size`` finite components take part, each component x as floor(``scale`` * x).
    Null vectors, other sizes, null, infinite or NaN components, and components beyond
    ``LIMIT`` after scaling give no row. The first centroids are the ``k`` vectors with
    the smallest SHA-256 of "seed:key" (all, if there are fewer); later ones are exact means, rounded
    down. A centroid without vectors stays. Repeated rows each count and each get a row.
    """
    whole = F.expr(f"size(_v) = {size} and forall(_v, x -> x is not null and not isnan(x) and abs(x) * {float(scale)!r}D < {LIMIT})")
    given = vectors.select(F.col(key).alias("_key"), F.col(vector).cast("array<double>").alias("_v")).where(whole)
    given = given.select("_key", F.expr(f"transform(_v, x -> cast(floor(x * {float(scale)!r}D) as int))").alias("_v"))
    first = given.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("_key").cast("string"), F.lit(""))), 256), "_v")
    start = np.array([r["_v"] for r in first.limit(k).collect()], dtype=np.int64).reshape(-1, size)
    kind = vectors.schema[key].dataType.simpleString()
    if not len(start):
        return vectors.sparkSession.createDataFrame(
            [], f"{key} {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        )
    pivots, pairs = _pivot_pairs(start)

    def measure(batches):
        for batch in batches:
            away = _to_pivots(_matrix(batch.column(1), size).astype(np.int64), pivots)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(away.reshape(-1)), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["_key", "_v", "_away"])

    kept = written(given.mapInArrow(measure, f"_key {kind}, _v array<int>, _away array<double>"), "pivot-distances")

    def assigned(batch, centroids):
        x = _matrix(batch.column("_v"), size).astype(np.int64)
        return x, *nearest(x, _matrix(batch.column("_away"), len(pivots)), centroids, pivots, pairs)[:2]

    def sums(centroids):
        def run(batches):
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                x, best, _ = assigned(batch, centroids)
                count += np.bincount(best, minlength=len(centroids))
                np.add.at(total, best, x)
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(some, size + 1)), pa.array(np.tile(np.arange(size + 1), len(some))),
                 pa.array(np.column_stack([total[some], count[some]]).reshape(-1))],
                names=["cluster", "place", "total"],
            )

        return run

    centroids = start
    for _ in range(rounds):
        # One number for each cluster and component comes back, however many vectors there are.
        parts = kept.mapInArrow(sums(centroids), "cluster bigint, place bigint, total bigint")
        found = parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()
        table = np.zeros((len(centroids), size + 1), dtype=np.int64)
        for r in found:
            table[r["cluster"], r["place"]] = r["total"]
        some = table[:, size] > 0
        centroids = centroids.copy()
        centroids[some] = table[some, :size] // table[some, size:]

    def last(batches):
        for batch in batches:
            _, best, least = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best.astype(np.int32)), pa.array(least)], names=[key, "cluster", "distance"]
            )

    out = written(kept.mapInArrow(last, f"{key} {kind}, cluster int, distance bigint"), "clusters")
    inertia = {r["cluster"]: r["s"] for r in out.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    rows = [(c, s, sum(inertia.values()), ",".join(map(str, centroids[c].tolist()))) for c, s in inertia.items()]
    about = out.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    about = about.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")
    # At most one row for each centroid.
    return out.join(F.broadcast(about), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
