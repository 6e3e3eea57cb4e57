"""Clean a document corpus for language-model training, stage by stage.

Every stage reads the documents the stage before it kept, and its result is written as
Parquet before the next one starts, so a lost executor never costs more than the running
stage. All stages but the last return the columns of ``documents``; the last returns the
mixed corpus, in which a document appears as often as its source's target asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import decontamination, jobs, mixing, simhash
from tripmart.plans.workspace import materialize, new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = jobs.train_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < jobs.TOXICITY_THRESHOLD)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the languages of the labelled ones; all with a letter if none is labelled."""
    return docs.where(jobs.train_language(docs, reject=True).recognises(F.col("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.remove_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed corpus, documents repeated or left out to meet their source's target."""
    return mixing.emit_mix(mixing.plan_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to the mixed corpus."""
    folder = new_work_folder(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}-{name}")
    return docs
