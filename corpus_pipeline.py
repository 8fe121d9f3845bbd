"""Cleans a table of documents for training: toxic texts, near-duplicates, benchmark leaks and secrets go, then the rest is tokenised.

Each stage takes (spark, documents, table folder) and works on all that the stage
before it kept. ``run`` writes every stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatrack.llm.common import written
from sigmatrack.llm.decontaminate import contamination
from sigmatrack.llm.queries import toxicity_scores
from sigmatrack.llm.secret_scan import find_with_ledger
from sigmatrack.llm.segmentations import segmentations
from sigmatrack.llm.simhash import near_duplicates
from sigmatrack.sources.tables import load


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``. The ids are written first, so Spark knows their size."""
    out = written(ids.select("doc_id").distinct(), name)
    return docs.join(out, docs["doc_id"].eqNullSafe(out["doc_id"]), "left_anti")


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that is no column of ``docs``."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.7. Rows that share an id go together."""
    scored = toxicity_scores(docs, load(spark, folder, "labels"))
    return _without(docs, scored.where("score >= 0.7"), "toxic-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group. Rows that repeat whole stay once; rows without an id all stay."""
    found = written(near_duplicates(docs, shingle=3, max_bits=2), "document-groups")
    kept = _without(docs, found.where("doc_id <> component_id"), "duplicate-documents")
    repeated = written(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").distinct()
    return _without(kept, repeated, "repeated-documents").unionByName(again)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage of ten words. Rows that share an id go together."""
    found = contamination(docs, load(spark, folder, "benchmark"), window=10)
    return _without(docs, found.where("n_hit > 0"), "leaking-documents")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str, ledger: str | None = None) -> DataFrame:
    """All documents, with [secret] in place of every secret; n_chars follows the text, if there is such a column."""
    found = find_with_ledger(docs, ledger)
    own, spans_of = _unused(docs, "blob"), _unused(docs, "found")
    spans = found.where("size(found) > 0").dropDuplicates(["blob"]).select(F.col("blob").alias(own), F.col("found").alias(spans_of))
    masked = F.expr(
        f"""aggregate({spans_of}, struct(0 as at, '' as said),
            (s, x) -> if(x.start >= s.at,
                struct(x.end as at, concat(s.said, substring(text, s.at + 1, x.start - s.at), '[secret]') as said),
                struct(greatest(s.at, x.end) as at, s.said as said)),
            s -> concat(s.said, substring(text, s.at + 1)))"""
    )
    joined = docs.withColumn(own, F.sha2(F.coalesce("text", F.lit("")), 256)).join(written(spans, "secret-spans"), own, "left")
    some = F.col(spans_of).isNotNull()
    joined = joined.withColumn("text", F.when(some, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.when(some, F.length("text")).otherwise(F.col("n_chars"))
        joined = joined.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of every document, for training with subword regularisation.

    The workers have served the stages before and will serve others, so they hold little at a time and keep nothing.
    """
    return segmentations(docs, k=2, edges_kept=1_000_000, chars_at_once=200_000, share=False)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_leaks),
    ("mask secrets", mask_secrets),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """All stages over the documents of a table folder. Texts in the ``ledger`` folder are not scanned for secrets again."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        own = {"ledger": ledger} if stage is mask_secrets else {}
        docs = written(stage(spark, docs, folder, **own), name.replace(" ", "-"))
    return docs
