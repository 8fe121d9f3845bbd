"""Ready-made jobs over a folder of Parquet tables: documents, labels, benchmark, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmatrack.llm.centroid_clusters import clusters
from sigmatrack.llm.decontaminate import contamination
from sigmatrack.llm.embedding_links import near_vectors
from sigmatrack.llm.language_model import text_scores
from sigmatrack.llm.license_scan import licences
from sigmatrack.llm.main_text import main_text
from sigmatrack.llm.secret_scan import find_with_ledger
from sigmatrack.llm.segmentations import segmentations
from sigmatrack.llm.simhash import near_duplicates
from sigmatrack.llm.source_mix import mix
from sigmatrack.llm.token_counts import token_counts
from sigmatrack.llm.toxicity import fit, toxicity
from sigmatrack.sources.tables import load

#: Labelled texts whose key has another remainder than 1 teach the toxicity model.
TOXICITY_FOLD = "crc32(cast(cast(doc_id as string) as binary)) % 3"


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(load(spark, folder, "pages"))


def text_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the interpolated model and under single words."""
    return text_scores(load(spark, folder, "documents"))


def near_vector_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of the same label with a cosine of 0.93 or more."""
    found = near_vectors(load(spark, folder, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    found = near_duplicates(load(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of ``docs`` by a model that learns from two of three folds of the labels."""
    return toxicity(docs, fit(docs, labels.where(f"{TOXICITY_FOLD} <> 1")))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a document is toxic, with the nearest labelled examples as evidence."""
    scored = toxicity_scores(load(spark, folder, "documents"), load(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        F.expr(f"{TOXICITY_FOLD} = 1").alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "evidence",
    )


def secret_job(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: how many of each kind, and where. Texts in the ``ledger`` folder are not scanned again."""
    found = find_with_ledger(load(spark, folder, "documents"), ledger)
    kind = lambda span: F.substring_index(span["rule"], ":", 1)
    spans = F.coalesce("found", F.array())

    def places(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")

    def number(name: str) -> Column:
        return F.size(F.filter(spans, lambda s: kind(s) == name)).cast("bigint").alias(f"n_{name}")

    base = F.filter(spans, lambda s: kind(s).isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[number(n) for n in ("assign", "access", "hex")],
        F.sha2(places(base), 256).alias("base_sha256"),
        places(spans).alias("spans"),
    )


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside benchmark passages of ten words, and the items they come from."""
    found = contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document, taken as a file under its source and language.

    A document that is nothing but a licence text speaks for those beside it that state none.
    """
    docs = load(spark, folder, "documents")
    # Documents of unknown source have nothing in common, so each lies in a directory of its own.
    apart = F.when(F.coalesce("source", F.lit("")) == "", F.concat(F.lit("//"), "doc_id", F.lit("/"))).otherwise("")
    files = docs.select(F.concat(apart, F.concat_ws("/", "source", "lang", "doc_id")).alias("path"), "text")
    found = licences(files, by_text=True)
    path, origin = (F.regexp_replace(c, "^//-?[0-9]+/", "").alias(c) for c in ("path", "origin"))
    return found.select(F.substring_index("path", "/", -1).cast("bigint").alias("doc_id"), path, "licence", "cosine", origin)


def token_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts(load(spark, folder, "documents"), limit=1024)


def segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, and the length of the text that each decodes to."""
    found = segmentations(load(spark, folder, "documents"), k=2, decode=True)
    return found.withColumn("n_chars", F.length("decoded")).drop("decoded")


def cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 16 clusters after three rounds, with each cluster's spread."""
    return clusters(load(spark, folder, "embeddings"), k=16, rounds=3)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return mix(load(spark, folder, "documents"), weights=(5, 2, 1), most=3)
