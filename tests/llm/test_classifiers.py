"""Held-out accuracy of the classifiers on the stored tables, and their odd cases."""

import pytest
from pyspark.sql import functions as F

from quotestream.llm import language_id, toxicity
from quotestream.llm.jobs import document_languages

ODD = [(1, None), (2, ""), (3, "123 ,.!"), (4, "x"), (4, "x"), (None, "the of and"), (5, "the " * 50000)]


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).join(truth, "doc_id").where("held_out")
    right, kept, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")),
                                   F.sum((~F.col("rejected")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total
    assert kept == total


@pytest.mark.parametrize("unknown", ["de", "es", "fr"])
def test_texts_in_an_unlearned_language_are_rejected(spark, sf001, unknown):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit_languages(documents.where(F.col("lang") != unknown))
    found = language_id.identify_languages(documents, model).groupBy((F.col("lang") == unknown).alias("unlearned")).agg(
        F.avg(F.col("rejected").cast("int")).alias("share"))
    shares = {row.unlearned: row.share for row in found.collect()}
    assert shares[True] >= 0.9
    assert shares[False] <= 0.02


def test_a_language_of_copies_is_learned(spark):
    table = spark.createDataFrame([(f"{word} und der die das", word) for word in "abcdefgh" for _ in range(40)],
                                  "text string, lang string")
    assert language_id.fit_languages(table, documents=1).languages == list("abcdefgh")


def test_language_of_odd_rows(spark):
    labelled = spark.createDataFrame([("the of and is", "en"), ("und der die das", "de"), ("x", None), (None, "fr")],
                                     "text string, lang string")
    table = spark.createDataFrame(ODD, "doc_id long, text string")
    model = language_id.fit_languages(labelled)
    found = {(r.doc_id, r.lang_pred) for r in language_id.identify_languages(table, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (None, "en"), (5, "en")} <= found
    far = spark.createDataFrame([(1, "日本語 中文")], "doc_id long, text string")
    assert language_id.identify_languages(far, model).first().rejected
    unfitted = language_id.fit_languages(labelled.where("lang = 'xx'"))
    assert {r.lang_pred for r in language_id.identify_languages(table, unfitted).collect()} == {"und"}
    assert language_id.identify_languages(table.where("doc_id = 9"), model).collect() == []


@pytest.fixture(scope="module")
def abuse(spark):
    """Made-up sentences, some with one of two rude words."""
    rows = [(i, f"word{i % 7} and word{i % 11} " + ("fool" if i % 10 == 0 else "dolt" if i % 10 == 5 else f"word{i % 17}") +
             f" word{i % 13}", int(i % 5 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_of_held_out_documents(spark, abuse):
    weights = toxicity.fit_toxicity(abuse.where("doc_id < 400"))
    assert len(weights) < 100
    found = toxicity.score_toxicity(abuse.where("doc_id >= 400"), weights).join(abuse, "doc_id").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found)


def test_toxicity_labels_apart_from_texts(spark, abuse):
    labels, texts = abuse.select("doc_id", "toxic"), abuse.select("doc_id", "text")
    assert toxicity.fit_toxicity(labels, texts) == toxicity.fit_toxicity(abuse)
    assert toxicity.fit_toxicity(labels, texts.where("doc_id < 0")) == {}


def test_toxicity_of_odd_rows(spark, abuse):
    weights = toxicity.fit_toxicity(abuse)
    found = toxicity.score_toxicity(spark.createDataFrame(ODD, "doc_id long, text string"), weights).collect()
    assert len(found) == len(ODD)
    assert all(0 <= r.score < 0.3 for r in found)
    assert toxicity.fit_toxicity(abuse.where("toxic = 7")) == {}
    assert toxicity.score_toxicity(abuse.where("doc_id < 0"), weights).collect() == []
