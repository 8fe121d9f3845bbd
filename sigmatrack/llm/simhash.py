"""Near-duplicate texts by SimHash fingerprints, joined on a binary trie.

A fingerprint keeps, for each of 64 bits, what most shingle hashes have there.
Fingerprints within a few bits of each other link their documents. To find all
such pairs, the fingerprints are cut into one band more than there may be
differing bits. Any linked pair then agrees on a whole band, so both sit below
one trie node when that band leads. Each task walks the tries below its nodes:
it goes down pairs of nodes together, adds up the differing bits and drops a
pair as soon as they exceed the budget.

Equal fingerprints are one trie leaf, so a group of copies of any size costs
one row in the join. A fingerprint has at most 2,080 others within two bits,
which bounds the pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import byte_rows, written
from sigmatrack.llm.components import connected_components

#: For each byte value, its eight bits as eight byte-wide counters in one integer.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text; 0 when it has no words.

    Letters A-Z count as lower case and ASCII white space parts words.
    Repeated shingles count each time. A text shorter than a shingle is one
    shingle itself.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s : e - 1], 42) for s, e in zip(starts, last)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    # A byte-wide counter holds up to 255 hashes.
    counts = np.add.reduceat(_LANES[rows], np.arange(0, len(rows), 255), axis=0)
    ones = counts.view(np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint bigint) for each row; the bigint holds the 64 bits."""

    def run(batches):
        for keys, texts in byte_rows(batches):
            prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(prints)], names=[key, "fingerprint"])

    return docs.select(F.col(key).cast("bigint"), text).mapInArrow(run, f"`{key}` bigint, fingerprint bigint")


def trie_pairs(prints: np.ndarray, lead: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of distinct sorted 64-bit values that share ``lead`` bits and differ in up to ``budget``.

    A trie node is a range of the sorted values. The frontier holds pairs of
    nodes at one depth with the bits in which their paths differ.
    """
    top = prints >> np.uint64(64 - lead)
    cut = np.flatnonzero(np.r_[True, top[1:] != top[:-1], True])
    big = np.diff(cut) > 1
    lo, hi = cut[:-1][big], cut[1:][big]
    a_lo, a_hi, b_lo, b_hi, differ = lo, hi, lo, hi, np.zeros(len(lo), np.int8)
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for bit in range(63 - lead, -1, -1):
        if not len(a_lo):
            break
        ones = np.r_[0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        same = a_lo == b_lo
        parts = [
            (a_lo, a_mid, b_lo, b_mid, differ, None),
            (a_mid, a_hi, b_mid, b_hi, differ, None),
            (a_lo, a_mid, b_mid, b_hi, differ + 1, None),
            (a_mid, a_hi, b_lo, b_mid, differ + 1, ~same),  # of a node with itself, once
        ]
        kept = []
        for al, ah, bl, bh, d, only in parts:
            keep = (ah > al) & (bh > bl) & (d <= budget) & ~((al == bl) & (ah - al == 1))
            kept.append([x[keep if only is None else keep & only] for x in (al, ah, bl, bh, d)])
        a_lo, a_hi, b_lo, b_hi, differ = (np.concatenate(x) for x in zip(*kept))
        leaf = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        i, j = a_lo[leaf], b_lo[leaf]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= budget
        found_a.append(i[near])
        found_b.append(j[near])
        a_lo, a_hi, b_lo, b_hi, differ = (x[~leaf] for x in (a_lo, a_hi, b_lo, b_hi, differ))
    return np.concatenate(found_a), np.concatenate(found_b)


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b) of ``id`` whose ``fingerprint`` differs in up to ``max_bits``, each pair once.

    ``prints`` has a row for each distinct fingerprint: fingerprint, id (bigint).
    """
    width, bands = 64 // (max_bits + 1), max_bits + 1

    def turned(values: np.ndarray, band: int) -> np.ndarray:
        by = np.uint64(band * width)
        return values if not band else (values << by) | (values >> (np.uint64(64) - by))

    def pairs(band: int, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        seen = turned(prints, band)
        order = np.argsort(seen)
        i, j = trie_pairs(seen[order], width, max_bits)
        i, j = order[i], order[j]
        differ = prints[i] ^ prints[j]
        first = np.ones(len(i), bool)  # a pair that agrees on several bands counts for the first
        for before in range(band):
            first &= turned(differ, before) >> np.uint64(64 - width) != 0
        return pa.RecordBatch.from_arrays([pa.array(ids[i[first]]), pa.array(ids[j[first]])], names=["a", "b"])

    def run(batches):
        held = None  # rows of the last node, which the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            cut = np.flatnonzero((rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1]))
            cut = cut[-1] + 1 if len(cut) else 0
            for band in np.unique(rows[0][:cut]):
                own = rows[0][:cut] == band
                yield pairs(int(band), rows[2][:cut][own].view(np.uint64), rows[3][:cut][own])
            held = [x[cut:] for x in rows]
        if held is not None and len(held[0]):
            yield pairs(int(held[0][0]), held[2].view(np.uint64), held[3])

    led = [
        F.struct(F.lit(i).alias("band"), F.expr(f"shiftrightunsigned({_turn(i * width)}, {64 - width})").alias("node"))
        for i in range(bands)
    ]
    nodes = prints.select(F.inline(F.array(*led)), "fingerprint", "id")
    return (
        nodes.repartition("band", "node")
        .sortWithinPartitions("band", "node")
        .mapInArrow(run, "a bigint, b bigint")
    )


def _turn(by: int) -> str:
    """SQL for the fingerprint turned left by so many bits."""
    return f"(shiftleft(fingerprint, {by}) | shiftrightunsigned(fingerprint, {64 - by}))" if by else "fingerprint"


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """(key, fingerprint bigint, component_id) for each row of ``docs``.

    component_id is the smallest key that a document reaches over links of
    fingerprints at most ``max_bits`` apart, its own included. Texts without
    words (null, empty, white space) have fingerprint zero and link like any
    other. Repeated rows come back as often as they came. Rows with a null key
    keep their fingerprint, link nothing and have a null component. An empty
    table gives an empty result. Other columns are ignored.
    """
    prints = written(fingerprints(docs, key, text, shingle), "fingerprints")
    first = prints.where(F.col(key).isNotNull()).groupBy("fingerprint").agg(F.min(key).alias("id"))
    first = written(first, "distinct-fingerprints")
    groups = connected_components(near_fingerprints(first, max_bits))
    classes = first.join(groups, first["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    found = prints.join(classes, "fingerprint", "left")
    known = F.when(F.col(key).isNotNull(), F.col("component_id"))
    return found.select(key, "fingerprint", known.alias("component_id"))
