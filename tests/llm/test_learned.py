"""Models trained on the tables: accuracy on held-out rows, and odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hearthlink.llm.language import document_languages, predict_language
from hearthlink.llm.toxicity import ExampleIndex, Vocabulary, document_toxicity, score_toxicity
from texts import odd_texts, prose


def test_language_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, base).join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 200 and right / n > 0.97


def test_language_of_odd_rows(spark):
    rows = [(i, t, None, "x") for i, t in enumerate(odd_texts())] + [(50 + i, prose(i, 50), "en", "x") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in predict_language(docs, F.lit(True)).collect()}
    assert len(found) == len(rows) and all(ok for _, ok in found.values())
    assert [found[i][0] for i in range(6)] == ["und", "und", "und", "en", "en", "en"]
    assert {r.lang_pred for r in predict_language(docs, F.lit(False)).collect()} == {"und"}


def test_every_language_is_learned_also_from_copies(spark):
    # Made-up languages, each with letters of its own.
    text = lambda lang, i: " ".join(chr(0x4E00 + 7 * lang + (i + k) % 7) * (1 + (i * k) % 3) for k in range(30))
    rows = [(text(lang, i), f"l{lang}") for lang in range(230) for i in range(6)] + [(text(500, 1), "copied")] * 3000
    docs = spark.createDataFrame(rows, "text string, lang string")
    right, n = predict_language(docs, F.lit(True)).agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    copied = predict_language(docs, F.lit(True)).where("lang = 'copied'").select("lang_pred").distinct().collect()
    assert n == len(rows) and right > 0.97 * n and [r.lang_pred for r in copied] == ["copied"]


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(2)
    dense = rng.poisson(0.15, (700, 40)) * (rng.random((700, 40)) < 0.5)
    idf = rng.uniform(1, 3, 40)
    rows, terms = np.nonzero(dense)
    index = ExampleIndex(Vocabulary(np.arange(40)), idf, list(range(700)), np.zeros(700, int), np.ones(700),
                         (rows, terms, dense[rows, terms]), 10)
    full = np.where(dense > 0, (1 + np.log(np.maximum(dense, 1))) * idf, 0)
    full = full / np.maximum(np.linalg.norm(full, axis=1, keepdims=True), 1e-9)
    for query in full[:60]:
        at = np.flatnonzero(query)
        if len(at):
            _, similar = index.nearest(at, query[at])
            want = np.sort(full @ query)[::-1][:10]
            assert np.allclose(similar, want[want > 0][:len(similar)], atol=1e-5) and len(similar) == (want > 1e-9).sum()


def test_toxicity_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, base).join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    hits = sum(r.toxic and r.predicted for r in rows)
    # Some texts labelled toxic here hold nothing but one repeated harmless word.
    assert hits / sum(r.toxic for r in rows) > 0.8 and hits / sum(r.predicted for r in rows) > 0.9


def test_toxicity_of_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, prose(i, 40) + (" zorkish" if i % 2 else ""), 1) for i in range(200)]
    rows += [(1000 + i, t, 1) for i, t in enumerate(odd_texts())] + [(None, "zorkish", 1), (2000, "A ZORKISH thing", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == len(rows)
    assert all((r.toxicity > 0.5) == ("zorkish" in (r.text or "").lower()) for r in found)
    assert next(r for r in found if r.doc_id == 2000).evidence[0].toxic == 1
    assert {r.toxicity for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
