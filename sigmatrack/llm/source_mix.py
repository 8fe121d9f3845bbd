"""Mix sources to target weights: how often each document is taken, so that every source gives its share of words.

Each document has a fixed hash, and a source's budget is a threshold on it:
documents below the threshold are taken once more than the others. Words are
summed by source and hash bucket to find the bucket where a budget ends, and
only that bucket is divided further, until one hash is left. No row is sorted,
and a smaller budget takes a part of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmatrack.llm.common import written
from sigmatrack.llm.places import placed

#: Each level of the histogram divides a bucket by so many further bits of the hash.
BITS = 10


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """``sources`` (of, weight, source_size) with ``target``: the words that each should give.

    All words together are shared out by weight. No target exceeds ``most``
    times its source's size; what is left over goes to the others by weight.
    """
    level, before = 0.0, None
    cap = F.col("source_size") * most
    while level != before:
        over = F.col("weight") * F.lit(level) > cap
        total, capped, weight = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0)),
        ).first()
        before, level = level, (total - capped) / weight if weight else level
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap.cast("double")))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, text).

    ``size`` is the number of words between white space; null and empty texts have none. ``taken`` is the size times
    the number of times that the mix takes the document, at most ``most``. Sources in code point order, null last,
    have the ``weights`` in turn. A source's taken words differ from its target by half of the rows that share one hash at
    most. Rows that share a doc_id and text share a hash and are taken alike.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    # The size enters too, so that repeated ids with other texts part.
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size"),
                        F.xxhash64(F.col("doc_id").cast("string"), "text").alias("hash"))
    sized = written(sized, "document-sizes")
    sources = sized.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("source_size"))
    sources = placed(sources, [], [F.col("of").asc_nulls_last()], ["of", "source_size"])
    turn = (F.col("place") - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    sources = written(sources.select("of", "source_size", weight.alias("weight")), "sources")
    targets = source_targets(sources, most)
    # Every document is taken `full` times; `rest` words are still to come from documents below the threshold.
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("full", full).withColumn("rest", F.col("target") - F.col("full") * F.col("source_size"))
    targets = written(targets, "source-targets")

    own = F.col("source").eqNullSafe(F.col("of"))
    inside = sized.join(targets.where("rest > 0").select("of", "rest"), own).select("of", "rest", "hash", "size")
    earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends, shift = [], 64
    while shift:
        shift = max(0, shift - BITS)
        bucket = F.shiftright("hash", shift).alias("bucket")
        sums = inside.groupBy("of", "rest", bucket).agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        sums = sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        end = written(sums.where("before <= rest and rest < before + words"), "boundary-buckets")
        # A bucket with one hash is decided: its documents are taken if that comes nearer to the target.
        ends.append(end.where("low = high").select("of", F.col("low").alias("end"), (F.col("rest") - F.col("before") > F.col("words") / 2).alias("with_end")))
        wide = end.where("low < high").select(F.col("of").alias("in"), (F.col("rest") - F.col("before")).alias("left"), F.col("bucket").alias("only"))
        if wide.isEmpty():
            break
        inside = inside.join(wide, F.col("of").eqNullSafe(F.col("in")) & (F.shiftright("hash", shift) == F.col("only")))
        inside = written(inside.select("of", F.col("left").alias("rest"), "hash", "size"), "boundary-documents")
    cuts = ends[0]
    for more in ends[1:]:
        cuts = cuts.union(more)
    cuts = cuts.withColumnRenamed("of", "cut_of")
    plan = written(targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left"), "source-thresholds")
    below = F.coalesce((F.col("hash") < F.col("end")) | ((F.col("hash") == F.col("end")) & F.col("with_end")), F.lit(False))
    taken = F.col("size") * (F.col("full") + below.cast("bigint"))
    return sized.join(plan, own).select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))
