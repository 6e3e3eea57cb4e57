"""Ready-to-run jobs over a folder of corpus tables, each taking ``(spark, folder)``.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
Parquet. Models are trained on labelled rows outside a held-out part, which is chosen by a
checksum of the document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    alignment, codebooks, cover_tree, decontamination, language, licenses, mixing, quality, simhash, top_k, toxicity, warc,
)
from tripmart.plans.workspace import new_work_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
CAPTURE_DATE = "2025-07-01T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(parts: int) -> Column:
    """Which of ``parts`` equal parts a document id falls in."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to the mix, with the size and target of its source."""
    plan = mixing.plan_mix(table(spark, folder, "documents"))
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model, trained without the held-out fifth of the labels."""
    return toxicity.train_on_labels(docs, labels.where(_part(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (_part(5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the overlap."""
    return decontamination.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a common license."""
    return licenses.find_licenses(table(spark, folder, "documents"), licenses.common_notices(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records read back."""
    path = new_work_folder(spark, "warc")
    warc.write_archives(warc.resolve_revisits(table(spark, folder, "pages")), path, CAPTURE_DATE)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    docs = table(spark, folder, "documents")
    model = quality.train_on_labels(docs, table(spark, folder, "labels").where(_part(5) != 0))
    score = model.score(F.col("text"), F.col("n_chars"))
    scored = docs.select("doc_id", (_part(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def train_language(docs: DataFrame, reject: bool = False) -> language.LanguageModel:
    """The language model, trained without the held-out quarter of the documents."""
    return language.train_on_labels(docs.where(_part(4) != 2), reject=reject)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    docs = table(spark, folder, "documents")
    found = train_language(docs).predict(F.col("text"))
    return docs.select("doc_id", (_part(4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    return top_k.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, its error and that of its label, and a digest of the codebooks."""
    encoded, books, _ = codebooks.fit_and_encode(table(spark, folder, "embeddings"))
    return codebooks.with_label_error(encoded).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.codebooks_digest(books)).alias("codebooks_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector, and whether it is the one to keep."""
    found = cover_tree.near_duplicate_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document."""
    return alignment.alignment_strength(alignment.align_documents(table(spark, folder, "documents")))
