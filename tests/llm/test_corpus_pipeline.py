"""The corpus pipeline over the smallest tables: every stage's decisions take effect."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import jobs, simhash


def test_stages_keep_the_documents_they_should(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = jobs.table(spark, folder, "documents")
    stages = dict(corpus_pipeline.STAGES)
    unique = stages["near_duplicates"](spark, docs, folder)
    assert unique.columns == docs.columns
    groups = simhash.near_duplicates(docs)
    assert {r.doc_id for r in unique.collect()} == {r.component_id for r in groups.collect()}
    leaked = {r.doc_id for r in jobs.benchmark_leaks(spark, folder).collect()}
    kept = {r.doc_id for r in stages["benchmark_leaks"](spark, docs, folder).collect()}
    assert leaked and kept == {r.doc_id for r in docs.collect()} - leaked
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} <= kept


def test_texts_in_languages_never_learned_are_dropped(spark, data_dir):
    docs = jobs.table(spark, f"{data_dir}/sf0.1", "documents").where(F.col("text").rlike(r"\p{L}"))
    learned = docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    kept = corpus_pipeline.drop_unknown_language(spark, learned, "").select("doc_id")
    share = lambda some: some.join(kept, "doc_id", "left_semi").count() / some.count()
    assert share(docs.where("lang = 'de'")) < 0.2
    assert share(docs.where("lang <> 'de'")) > 0.98


def test_gibberish_is_no_language(spark, data_dir):
    rng = random.Random(1)
    made_up = [(-i, "".join(rng.choices("bcdfghjklmnpqrstvwxz0123456789#%&*+=/", k=200)), None, "s", None) for i in range(1, 101)]
    docs = jobs.table(spark, f"{data_dir}/sf0.1", "documents")
    kept = corpus_pipeline.drop_unknown_language(spark, docs.unionAll(spark.createDataFrame(made_up, docs.schema)), "")
    assert kept.where("doc_id < 0").count() < 5


def test_texts_with_letters_stay_if_no_language_is_labelled(spark):
    rows = [(1, "Some words.", None), (2, "12 34", None), (3, None, None), (4, "né", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()} == {1, 4}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    other = "a text of its own without an id"
    rows = [(7, "delivered twice", "x")] * 40 + [(3, "Delivered twice", "y"), (None, "delivered twice", "z")]
    rows += [(None, other, "x"), (None, other, "x"), (None, "one more that nobody else has", "x"), (7, "same id but new text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[i] for i in (40, 42, 44, 45)}, key=str)
