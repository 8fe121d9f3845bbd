"""Trie of conversations by their first turns, with totals over every subtree.

A node stands for a distinct sequence of first turns. Subtree totals come from
centroid decomposition of the parent links. In a component of the forest, the
nodes that carry over half of its weight form the path from its top to its
centroid. What lies at and below the centroid is summed and added to all nodes
of that path; then the centroid goes, and its subtrees and the part above it
are components of their own. Each step at least halves a component's weight, so
even a trie that is one long chain takes few steps.

Large components are split by joins over all nodes at once. Small ones are
finished in tasks, many side by side.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatrack.llm.common import written
from sigmatrack.llm.places import placed

#: Turns below a component's top, over all its conversations, up to which a task finishes it.
SMALL = 20_000
#: Conversation ids joined to one string at a time.
IDS_AT_ONCE = 8192
EMPTY = hashlib.sha256().hexdigest()
COUNTS = ("leaves", "saved_tokens")


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words, length): one row for each conversation and number of first turns.

    A node is named by two XOR sums over the hashes of its turns and their places, so a long conversation
    is worked on in parts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    keep = [
        F.xxhash64("role", "text").alias("one"),
        F.xxhash64("text", F.lit(1), "role").alias("two"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    ]
    rows = placed(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], keep)
    rows = rows.withColumns({"one": F.xxhash64("place", "one", "two"), "two": F.xxhash64("two", "place", "one")})
    parts = rows.groupBy("conv_id", "part").agg(F.bit_xor("one").alias("_a"), F.bit_xor("two").alias("_b"), F.max("place").alias("_last"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    parts = parts.select(
        "conv_id", "part", F.max("_last").over(whole).alias("length"),
        *[F.coalesce(F.bit_xor(c).over(earlier), zero).alias(c) for c in ("_a", "_b")],
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"a": F.bit_xor("one").over(so_far), "b": F.bit_xor("two").over(so_far)}).join(parts, ["conv_id", "part"])
    a, b = F.col("a").bitwiseXOR(F.col("_a")), F.col("b").bitwiseXOR(F.col("_b"))
    rows = rows.select(
        "conv_id", F.col("place").alias("depth"), F.struct(a.alias("a"), b.alias("b")).alias("node"),
        F.struct(a.bitwiseXOR(F.col("one")).alias("a"), b.bitwiseXOR(F.col("two")).alias("b")).alias("parent"), "words", "length",
    )
    lengths = rows.where("depth = 1").select("conv_id", "length")
    tops = ids.where("conv_id is not null").select("conv_id").distinct().join(lengths, "conv_id", "left")
    root = F.struct(zero.alias("a"), zero.alias("b"))
    tops = tops.select(
        "conv_id", zero.alias("depth"), root.alias("node"), F.lit(None).cast(rows.schema["parent"].dataType).alias("parent"),
        zero.alias("words"), F.coalesce("length", zero).alias("length"),
    )
    return rows.unionByName(tops)


def _digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the ascending conv_ids of each node. Many ids are first joined to strings, in parallel."""

    def runs(batches):
        for batch in batches:
            ids = batch.column(2).to_numpy()
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(ids)])
            cuts = np.unique(np.r_[new, np.arange(0, len(ids), IDS_AT_ONCE)])
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(a[cuts]), pa.array(b[cuts]), pa.array(ids[cuts]), pa.array(texts, pa.string())], names=["a", "b", "first", "ids"]
            )

    def digests(batches):
        of, state = None, None
        for batch in batches:
            out = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == of:
                    state.update(b",")
                else:
                    if of:
                        out.append((*of, state.hexdigest()))
                    of, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["a", "b", "ends_sha256"])
        if of:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*of, state.hexdigest())], names=["a", "b", "ends_sha256"])

    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = ends.select("node.a", "node.b", "conv_id").repartitionByRange(n, "a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    rows = rows.mapInArrow(runs, "a bigint, b bigint, first bigint, ids string")
    rows = rows.repartition(n, "a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digests, "a bigint, b bigint, ends_sha256 string")
    return rows.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _split(open_: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Take the centroid out of every component of ``open_``. Its row is finished (``closed``); the others get their new component."""
    total = open_.groupBy("top").agg(F.max("weight").alias("total"))
    marked = open_.join(total, "top").withColumn("heavy", F.col("weight") * 2 > F.col("total"))
    centroid = marked.where("heavy").groupBy("top").agg(F.max_by(F.struct("node", "depth", "weight"), "depth").alias("c"))
    # The way from the root to a node is that of any of its conversations.
    way = prefixes.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), F.col("node").alias("child"), F.col("parent").alias("over"))
    marked = marked.join(centroid, "top")
    marked = marked.join(way, (F.col("conv_id") == F.col("of")) & (F.col("c.depth") + 1 == F.col("at")) & (F.col("depth") >= F.col("at")), "left")
    below = F.coalesce(F.col("over") == F.col("c.node"), F.lit(False))
    marked = marked.withColumns({"closed": F.col("node") == F.col("c.node"), "below": below}).drop("of", "at", "over")
    marked = written(marked, "trie-centroids")
    sums = marked.where("closed or below").groupBy("top").agg(*[F.sum(f"own_{c}").alias(f"sum_{c}") for c in COUNTS])
    on_path = F.col("heavy") & ~F.col("below")
    return marked.join(sums, "top").select(
        F.when(F.col("below"), F.col("child")).otherwise(F.col("top")).alias("top"),
        "node", "conv_id", "depth", "parent_conv_id",
        F.when(on_path & ~F.col("closed"), F.col("weight") - F.col("c.weight")).otherwise(F.col("weight")).alias("weight"),
        *[f"own_{c}" for c in COUNTS],
        *[F.when(on_path, F.col(c) + F.col(f"sum_{c}")).otherwise(F.col(c)).alias(c) for c in COUNTS],
        "closed",
    )


def subtree_totals(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, own: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Sums of ``own`` over every subtree of a forest, plus ``more``, by centroid decomposition of all trees at once.

    ``parent`` is a node's own index at a top; ``weight`` is a sum of positive numbers over each subtree.
    """
    def nearest_marked(marks):
        jump = np.where(marks, np.arange(len(parent)), parent)
        while not np.array_equal(jump, again := jump[jump]):
            jump = again
        return jump

    nodes = np.arange(len(parent))

    def nearest(marks):
        """The nearest marked node on the way up from each node, itself included."""
        jump = np.where(marks, nodes, parent)
        while not np.array_equal(jump, again := jump[jump]):
            jump = again
        return jump

    parent, weight, more = parent.copy(), weight.copy(), more.copy()
    top = nearest(parent == nodes)
    centroid, live = np.zeros_like(nodes), np.ones(len(nodes), dtype=bool)
    while live.any():
        heavy = np.flatnonzero(live & (2 * weight > weight[top]))
        heavy = heavy[np.argsort(depth[heavy], kind="stable")]
        centroid[top[heavy]] = heavy  # the deepest comes last and stays
        at = centroid[top]
        child = live & (parent == at)
        label = nearest(child | (at == nodes) | (parent == nodes))
        below = live & ((label == at) | (parent[label] == at))
        sums = np.zeros_like(own)
        np.add.at(sums, at[below], own[below])
        more[heavy] += sums[at[heavy]]
        path = heavy[heavy != at[heavy]]
        weight[path] -= weight[at[path]]
        live[at[heavy]] = False
        parent = np.where(child | ~live, nodes, parent)
        top = np.where(live, label, nodes)
    return more


def _finish(small: DataFrame) -> DataFrame:
    """Subtree totals of components that fit in a task; a task holds few of them at a time."""
    names = ["a", "b", "conv_id", "depth", "parent_conv_id", "weight", *[f"own_{c}" for c in COUNTS], *COUNTS]

    def block(table):
        conv, depth, over, weight, *counts = (table.column(i).to_numpy() for i in range(2, len(names)))
        tops = np.r_[True, (np.diff(table.column(0).to_numpy()) != 0) | (np.diff(table.column(1).to_numpy()) != 0)]
        ids, code = np.unique(np.r_[conv, np.where(tops, conv, over)], return_inverse=True)
        code = code * (int(depth.max()) + 2) + np.r_[depth, np.where(tops, depth, depth - 1)]
        order = np.argsort(code[: len(conv)])
        parent = order[np.searchsorted(code[: len(conv)], code[len(conv) :], sorter=order)]
        found = subtree_totals(parent, depth, weight, np.stack(counts[:2], axis=1), np.stack(counts[2:], axis=1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (conv, depth, found[:, 0], found[:, 1])], names=["conv_id", "depth", *COUNTS])

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            a, b = held.column(0).to_numpy(), held.column(1).to_numpy()
            starts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            if len(starts) and starts[-1] >= SMALL:
                yield block(held.slice(0, starts[-1]))
                held = held.slice(starts[-1])
        if held is not None and len(held):
            yield block(held)

    rows = small.repartition(int(small.sparkSession.conf.get("spark.sql.shuffle.partitions")), "top")
    rows = rows.select("top.a", "top.b", *names[2:]).sortWithinPartitions("a", "b", "depth")
    return rows.mapInArrow(run, "conv_id bigint, depth bigint, leaves bigint, saved_tokens bigint")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns`` (conv_id, turn, role, text), the empty one included.

    Turns are ordered by turn (null first), role and text; null roles and texts are empty. ``ids`` (conv_id) may
    name further conversations, without turns. Rows without a conv_id are left out; repeated turns count as turns.

    A node is named by ``conv_id``, the smallest conversation that starts with its turns, and ``depth``, their number.
    ``n_convs`` conversations start so, and ``ends_sha256`` is the digest of those that end there. ``n_children``
    counts the nodes one turn longer. Over the node and all below it, ``n_leaves`` counts the nodes without
    children, and ``saved_tokens`` the words of last turns that need no second reading when nodes are read once.
    """
    prefixes = written(_prefixes(turns, turns.select("conv_id") if ids is None else ids.select("conv_id").union(turns.select("conv_id"))), "prefixes")
    nodes = prefixes.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("parent").alias("parent"),
        F.max("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = written(nodes, "trie-nodes")
    over = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(over, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    names = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = written(nodes.join(names, "parent", "left"), "trie-links")

    own: dict[str, Column] = {"leaves": (F.col("n_children") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    root = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    links = nodes.select(
        root.alias("top"), "node", "conv_id", "depth", "parent_conv_id", "weight",
        *[c.alias(f"own_{n}") for n, c in own.items()], *[F.lit(0).cast("bigint").alias(n) for n in own],
    )
    done, small = [], []
    while not links.isEmpty():
        now = written(_split(links, prefixes), "trie-components")
        done.append(now.where("closed").select("conv_id", "depth", *COUNTS))
        left = now.where("not closed").drop("closed")
        size = left.groupBy("top").agg(F.max("weight").alias("size"))
        left = left.join(size, "top")
        small.append(left.where(F.col("size") <= SMALL).drop("size"))
        links = written(left.where(F.col("size") > SMALL).drop("size"), "trie-large")
    if not done:
        totals = nodes.select("conv_id", "depth", *[c.alias(n) for n, c in own.items()])
    else:
        rest = small[0]
        for more in small[1:]:
            rest = rest.union(more)
        totals = _finish(rest)
        for more in done:
            totals = totals.union(more)
    ends = _digests(prefixes.where("depth = length"))
    return nodes.join(totals, ["conv_id", "depth"]).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"),
    )
