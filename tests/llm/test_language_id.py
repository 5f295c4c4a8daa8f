import os

from pyspark.sql import functions as F

from cartwheel.llm.language_id import document_languages, fit, ngram_codes, training_sample, with_language
from tests.llm.samples import documents


def test_held_out_accuracy(spark):
    root = os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.01"
    found = document_languages(spark, root).join(
        spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_odd_texts(spark):
    texts = ["wir und die zeit ist", "the time and the day"] * 10 + [None, "", "12 $% 3", "die", "the " * 50_000]
    langs = ["de", "en"] * 10 + [None, "en", "de", None, None]
    docs = documents(spark, texts, langs)
    model = fit(training_sample(docs))
    rows = {r.doc_id: r for r in with_language(docs, model, "doc_id").collect()}
    assert [rows[i].lang_pred for i in range(20, 25)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert with_language(docs.limit(0), model, "doc_id").count() == 0


def test_without_labels_everything_is_unknown(spark):
    docs = documents(spark, ["some text"], [None])
    assert with_language(docs, fit(training_sample(docs)), "doc_id").first().lang_pred == "und"


def test_ngrams_ignore_case_and_punctuation():
    assert (ngram_codes("Äb-c") == ngram_codes("äB c")).all()
    assert len(ngram_codes("...")) == 0
