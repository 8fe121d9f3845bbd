"""Exact threshold pairs of embeddings by walking cover trees in pairs.

A cover tree nests levels of nodes. The points below a node lie within its
covering radius, and the radius about halves from level to level. Two trees
are walked together: if the nearest points that two nodes could have are too
far apart, the pair is dropped; if even the farthest are close enough, all
their points link at once and are only counted; otherwise their children are
compared. Distances on the unit sphere stand for cosines.

Equal vectors are one point with a weight. Labels too large for a task are cut
into cells around a bounded set of centres, the top level of the tree, and large
cells into chunks. A task then gets two chunks whose cells may hold a pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import written
from sigmatrack.llm.components import connected_components, smallest_reachable

#: Distinct vectors of a label in one task, and centres of the top level.
CHUNK, CENTRES = 8192, 128
#: Distances from rounded dot products are off by up to about 1e-8.
_SLACK = 1e-7


def _distance(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * dots))


class CoverNode:
    """Points within ``radius`` of a centre point; ``kids`` cover them with about half the radius."""

    __slots__ = ("centre", "radius", "points", "kids", "centres", "radii")

    def __init__(self, x: np.ndarray, centre: int, points: np.ndarray, away: np.ndarray):
        self.centre, self.points, self.kids = centre, points, []
        self.radius = max(float(away.max()), _SLACK) if len(points) > 1 else 0.0
        if self.radius == _SLACK:  # too close to tell apart by distance
            self.kids = [CoverNode(x, int(i), np.array([i]), np.zeros(1)) for i in points]
        elif self.radius:
            reach, rest = self.radius / 2, points
            while len(rest):
                head = centre if not self.kids else int(rest[0])  # a centre is its own child
                d = away if not self.kids else _distance(x[rest] @ x[head])
                near = d <= reach
                near |= rest == head
                self.kids.append(CoverNode(x, head, rest[near], np.where(rest[near] == head, 0.0, d[near])))
                rest = rest[~near]
        members = self.kids or [self]
        self.centres = np.array([k.centre for k in members])
        self.radii = np.array([k.radius for k in members])


def cover_tree(x: np.ndarray, points: np.ndarray) -> CoverNode:
    return CoverNode(x, int(points[0]), points, np.where(points == points[0], 0.0, _distance(x[points] @ x[points[0]])))


def linked(x: np.ndarray, weight: np.ndarray, a: CoverNode, b: CoverNode, cosine: float, rows: int = 512):
    """(links of each point, two arrays that connect what is linked) for the points of ``a`` with those of ``b``.

    A point's links count the weights at their other ends. Pass the same node
    twice for the pairs within it.
    """
    limit = math.sqrt(2.0 - 2.0 * cosine)
    count = np.zeros(len(x), np.int64)
    ends: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]

    def join(p: CoverNode, q: CoverNode) -> None:
        """Link all points of two nodes, or all within one."""
        if p is q:
            count[p.points] += weight[p.points].sum() - weight[p.points]
        else:
            count[p.points] += weight[q.points].sum()
            count[q.points] += weight[p.points].sum()
            ends[0].append(q.points)
            ends[1].append(np.full(len(q.points), p.centre))
        ends[0].append(p.points)
        ends[1].append(np.full(len(p.points), q.centre))

    todo = [(a, b)]
    while todo:
        p, q = todo.pop()
        if p is q and 2 * p.radius <= limit - _SLACK:
            join(p, q)
            continue
        own, other = p.kids or [p], q.kids or [q]
        for at in range(0, len(own), rows):
            centres, radii = p.centres[at : at + rows], p.radii[at : at + rows]
            dots = x[centres] @ x[q.centres].T
            reach = radii[:, None] + q.radii
            if p is q:  # each pair of children once
                dots[np.tri(*dots.shape, at, dtype=bool)] = -1.0
            near = dots >= 1 - (limit + reach + _SLACK) ** 2 / 2
            near &= dots > -1.0
            i, j = np.nonzero(near)
            d, r = dots[i, j], reach[i, j]
            single = r == 0
            exact = single & (d >= cosine)
            u, v = centres[i[exact]], q.centres[j[exact]]
            np.add.at(count, u, weight[v])
            np.add.at(count, v, weight[u])
            ends[0].append(u)
            ends[1].append(v)
            for m, n, far in zip(i[~single] + at, j[~single], _distance(d[~single]) + r[~single]):
                if far <= limit - _SLACK:
                    join(own[m], other[n])
                else:
                    todo.append((own[m], other[n]))
        if p is q:
            todo += [(k, k) for k in p.kids if len(k.points) > 1]
    return count, np.concatenate(ends[0]), np.concatenate(ends[1])


def _units(vectors: DataFrame, key: str, embedding: str, label: str) -> DataFrame:
    """(id, label, unit): vectors of length one as packed doubles; null where nothing can link."""

    def run(batches):
        for batch in batches:
            units = []
            for row in batch.column(2).to_pylist():
                x = np.array(row if row else [0.0], np.float64)  # None becomes NaN
                norm = np.linalg.norm(x / (np.abs(x).max() or 1.0)) * np.abs(x).max()
                units.append((x / norm + 0.0).tobytes() if np.isfinite(norm) and norm > 0 else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(units, pa.binary())], names=["id", "label", "unit"]
            )

    chosen = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), embedding)
    return chosen.mapInArrow(run, "id bigint, label string, unit binary")


def _dealt(points: DataFrame, cosine: float, chunk: int, centres: int) -> DataFrame:
    """(label, bytes, one, two, side, id, unit, n): each point once for every task that needs it.

    A task is named by its two chunks; ``side`` tells which of them a row is in.
    """
    points = points.withColumn("bytes", F.octet_length("unit"))
    large = points.groupBy("label", "bytes").count().where(F.col("count") > chunk).drop("count")
    whole = points.join(large, ["label", "bytes"], "left_anti")
    whole = whole.select("label", "bytes", F.lit("").alias("one"), F.lit("").alias("two"), F.lit(0).alias("side"), "id", "unit", "n")
    cut = points.join(large, ["label", "bytes"], "left_semi")
    heads = [np.frombuffer(r[0]) for r in cut.orderBy(F.xxhash64("id"), "id").select("unit").limit(centres).collect()]
    if not heads:
        return whole

    def nearest(batches):
        for batch in batches:
            cells, away = [], []
            for unit in batch.column(2).to_pylist():
                x = np.frombuffer(unit)
                d = [float(_distance(h @ x)) if len(h) == len(x) else 2.0 for h in heads]
                cells.append(int(np.argmin(d)))
                away.append(min(d))
            new = [pa.array(cells, pa.int32()), pa.array(away, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "cell", "away"])

    schema = "label string, id bigint, unit binary, n bigint, bytes int, cell int, away double"
    cut = written(cut.select("label", "id", "unit", "n", "bytes").mapInArrow(nearest, schema), "embedding-cells")
    cells = cut.groupBy("label", "bytes", "cell").agg(
        F.max("away").alias("radius"), F.ceil(F.count("*") / chunk).cast("int").alias("chunks")
    )
    apart = [
        (i, j, float(_distance(a @ b)) if len(a) == len(b) else 0.0)
        for i, a in enumerate(heads)
        for j, b in enumerate(heads)
        if i <= j
    ]
    apart = points.sparkSession.createDataFrame(apart, "cell int, cell2 int, apart double")
    second = cells.select("label", "bytes", *[F.col(c).alias(f"{c}2") for c in ("cell", "radius", "chunks")])
    reach = F.col("radius") + F.col("radius2") + (math.sqrt(2.0 - 2.0 * cosine) + _SLACK)
    pairs = cells.join(second, ["label", "bytes"]).join(apart, ["cell", "cell2"]).where(F.col("apart") <= reach)
    pairs = pairs.select("*", F.explode(F.expr("sequence(0, chunks - 1)")).alias("part"))
    pairs = pairs.select("*", F.explode(F.expr("sequence(0, chunks2 - 1)")).alias("part2"))
    pairs = pairs.where("cell < cell2 or part <= part2").select(
        "label", "bytes", F.concat_ws(":", "cell", "part").alias("one"), F.concat_ws(":", "cell2", "part2").alias("two")
    )
    part = F.pmod(F.xxhash64("id"), F.col("chunks"))
    cut = cut.join(cells.select("label", "bytes", "cell", "chunks"), ["label", "bytes", "cell"])
    cut = cut.select("label", "bytes", F.concat_ws(":", "cell", part).alias("own"), "id", "unit", "n")
    for side, name in enumerate(("one", "two")):
        needed = pairs if not side else pairs.where("one <> two")
        dealt = cut.join(needed.withColumn("own", F.col(name)), ["label", "bytes", "own"])
        whole = whole.union(dealt.select("label", "bytes", "one", "two", F.lit(side), "id", "unit", "n"))
    return whole


def near_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    chunk: int = CHUNK,
    centres: int = CENTRES,
) -> DataFrame:
    """(key, n_links, component_id) for each row of ``vectors``.

    Two vectors link if their labels are equal and their cosine is at least
    ``cosine``. n_links counts the other vectors linked directly; component_id
    is the smallest key reachable over links, the row's own included. Rows
    whose label or vector is null, or whose vector is empty, zero or holds a
    null or a number that is not finite, link with nothing, nor do rows with a
    null key. Vectors of different lengths do not link. Rows that repeat a key
    count as vectors of their own. An empty table gives an empty result.
    """
    units = written(_units(vectors, key, embedding, label), "unit-vectors")
    usable = units.where("id is not null and label is not null and unit is not null")
    points = written(
        usable.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct-vectors"
    )

    def compare(table: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(table.num_rows, -1)
        ids, weight, side = (table[c].to_numpy() for c in ("id", "n", "side"))
        trees = [cover_tree(x, np.flatnonzero(side == s)) for s in np.unique(side)]
        count, u, v = linked(x, weight, trees[0], trees[-1], cosine)
        nodes, low = smallest_reachable(ids[u], ids[v])
        root = ids.copy()
        if len(nodes):
            at = np.minimum(np.searchsorted(nodes, ids), len(nodes) - 1)
            root = np.where(nodes[at] == ids, low[at], ids)
        kept = (count > 0) | (root != ids)
        return pa.table({"id": ids[kept], "root": root[kept], "links": count[kept]})

    found = written(
        _dealt(points, cosine, chunk, centres)
        .groupBy("label", "bytes", "one", "two")
        .applyInArrow(compare, "id bigint, root bigint, links bigint"),
        "embedding-links",
    )
    groups = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = points.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    classes = classes.select(
        "label",
        "unit",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    some = F.col("id").isNotNull()
    return units.join(classes, ["label", "unit"], "left").select(
        F.col("id").alias(key),
        F.when(some, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        F.when(some, F.coalesce("component_id", "id")).alias("component_id"),
    )
