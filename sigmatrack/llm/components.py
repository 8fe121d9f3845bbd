"""Connected components of a link table, without gathering links or nodes in one place."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import written


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, smallest node that each reaches) for links held in two arrays."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    ia, ib = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[ia], root[ib])
        new = root.copy()
        for side in (ia, ib, root[ia], root[ib]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _contract(batches):
    """Replace the links of a batch by one link from each node to the smallest it reaches."""
    for batch in batches:
        a, b = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if len(a):
            nodes, low = smallest_reachable(a, b)
            far = nodes != low
            yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(low[far])], names=["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node it reaches.

    ``links`` has two bigint columns and no nulls; direction, repeats and links
    of a node to itself do not matter. Each batch first shrinks to a forest
    where it was made. The rest alternates two star steps: neighbours above a
    node move to its smallest neighbour, then those below. Both only take
    minima by key, which Spark combines before the shuffle, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    now = written(links.mapInArrow(_contract, "u bigint, v bigint").distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct()
            )
        before = state
        both = now.union(now.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = written(small.union(low).distinct(), "components")
