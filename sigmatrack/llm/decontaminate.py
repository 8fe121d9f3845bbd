"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

A window is a run of consecutive benchmark words that counts as leaked when a
document holds it word for word. All shingles of a window must then occur in
the document, so it is enough to look for one: the rarest, which is the
window's prefix under a common order of the shingles. Documents send only the
shingles that may be such a prefix; a fixed-size bit table built from the
benchmark tells. The joined rows know where in the window the shingle stands,
which fixes the only place in the document where the window can be, and the
words there are compared.

Everything is DataFrame expressions. No document text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmatrack.llm.common import written

#: ASCII characters that part words, capitals not among them.
PARTS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: 64-bit slots of the bit table: one megabyte, whatever the benchmark's size.
SLOTS = 131_072


def words(text: Column) -> Column:
    """Words of a text, as written; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), PARTS), lambda w: w != "")


def _hashes(words: Column) -> Column:
    """A hash for each word, whatever its case. Words that differ only in other letters' case are told apart later."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _shingles(hashes: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position on that has so many left."""
    return F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]),
    )


def windows(benchmark: DataFrame, item: str, text: str, window: int, shingle: int) -> DataFrame:
    """(item, window_words, size, prefix, offset): each distinct window with its rarest shingle and where that stands.

    An item with fewer words than a window is one window. Shingles are shorter
    in windows that are shorter than a shingle.
    """
    items = benchmark.select(F.col(item).alias("item"), F.translate(text, UPPER, LOWER).alias("text"))
    items = items.select("item", words(F.col("text")).alias("w")).where("size(w) > 0")
    spans = items.select(
        "item",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (window - 1))),
                lambda at: F.slice("w", at, F.least(F.lit(window), F.size("w"))),
            )
        ).alias("window_words"),
    ).distinct()
    size = F.least(F.lit(shingle), F.size("window_words"))
    hashed = spans.withColumn("size", size).withColumn("h", _hashes(F.col("window_words")))
    parts = None
    for n in range(1, shingle + 1):
        own = hashed.where(F.col("size") == n).select(
            "item", "window_words", "size", F.posexplode(_shingles(F.col("h"), n)).alias("offset", "prefix")
        )
        parts = own if parts is None else parts.union(own)
    often = parts.groupBy("prefix").agg(F.count("*").alias("often"))
    rarest = F.min_by(F.struct("prefix", "offset"), F.struct("often", "prefix", "offset"))
    return (
        parts.join(often, "prefix")
        .groupBy("item", "window_words", "size")
        .agg(rarest.alias("p"))
        .select("item", "window_words", "size", "p.prefix", "p.offset")
    )


def _slot(prefix: Column) -> Column:
    return F.pmod(prefix, F.lit(SLOTS)).cast("int")


def _bit(prefix: Column) -> Column:
    return F.pmod(F.shiftright(prefix, 32), F.lit(64)).cast("int")


def _bit_table(found: DataFrame) -> DataFrame:
    """One row: an array of SLOTS longs in which each prefix has its bit set."""
    bits = found.select(_slot(F.col("prefix")).alias("slot"), F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(F.col("prefix"))).alias("bits"))
    every = found.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(0).cast("bigint").alias("bits"))
    slots = bits.union(every).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    return slots.agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "bits"))), lambda x: x["bits"]).alias("t"))


def _candidates(n: int, table: Column, reach: int) -> Column:
    """(size, prefix, at, first, around) for the n-word shingles of a text that may be a window's prefix.

    ``around`` holds the words from position ``first`` on, so many on both sides
    as a window with this shingle can reach.
    """
    marked = F.transform(_shingles(F.col("h"), n), lambda h, at: F.struct(h.alias("prefix"), at.alias("at")))
    may = F.filter(marked, lambda x: F.getbit(F.get(table, F.pmod(x["prefix"], F.lit(SLOTS))), _bit(x["prefix"])) == 1)
    first = lambda x: F.greatest(x["at"] - reach, F.lit(0))
    return F.transform(
        may,
        lambda x: F.struct(
            F.lit(n).alias("size"),
            x["prefix"].alias("prefix"),
            x["at"].alias("at"),
            first(x).alias("first"),
            F.slice("w", first(x) + 1, F.lit(n + 2 * reach)).alias("around"),
        ),
    )


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    shingle: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """(documents, passages): all rows of ``docs``, and where benchmark windows stand in them.

    documents: row (an id made here), the key, n_words. passages: row, item,
    start, length; ``start`` counts words from 0, and each (row, item, start)
    comes once. Letters A-Z count as lower case. Null and empty texts have no
    words and no passages, null and empty items no windows. Repeated rows and
    null keys are rows of their own. Other columns are ignored.
    """
    known = written(windows(benchmark, item, item_text, window, shingle), "benchmark-windows")
    table = _bit_table(known).scalar()
    sizes = sorted(r[0] for r in known.select("size").distinct().collect())  # at most ``shingle`` numbers
    found = [_candidates(n, F.col(f"table{n}"), window - n if n == shingle else 0) for n in sizes]
    none = F.array().cast("array<struct<size:int,prefix:bigint,at:int,first:int,around:array<string>>>")
    split = docs.select(F.monotonically_increasing_id().alias("row"), key, words(F.col(text)).alias("w"))
    # Each column is used once, so Spark puts the subquery in its place and no row carries the table.
    split = split.withColumn("h", _hashes(F.col("w"))).withColumns({f"table{n}": table for n in sizes})
    scanned = split.select("row", key, F.size("w").cast("bigint").alias("n_words"), F.concat(none, *found).alias("found"))
    scanned = written(scanned, "benchmark-candidates")
    placed = scanned.where("size(found) > 0").select("row", F.inline("found")).join(known, ["size", "prefix"])
    start, length = F.col("at") - F.col("offset"), F.size("window_words")
    there = F.slice("around", start - F.col("first") + 1, length)
    lower = F.transform(there, lambda w: F.translate(w, UPPER, LOWER))
    passages = (
        placed.where(start >= F.col("first"))
        .where(lower == F.col("window_words"))
        .select("row", "item", start.alias("start"), length.alias("length"))
        .distinct()
    )
    return scanned.drop("found"), passages


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """(key, n_words, n_hit, items) for each row of ``docs``.

    n_hit counts the words inside any passage of ``leaks``, whose options this
    takes; items lists the benchmark items with one, sorted as strings.
    """
    rows, passages = leaks(docs, benchmark, key, **options)
    passages = written(passages, "benchmark-passages")
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = passages.select("row", "start", "length").distinct()
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    hit = spans.select("row", F.greatest(fresh, F.lit(0)).alias("n")).groupBy("row").agg(F.sum("n").alias("n_hit"))
    items = passages.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return (
        rows.join(hit.join(items, "row"), "row", "left")
        .select(
            key,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
