"""End-to-end jobs against their laws: fixed counts, exact split sizes, metrics consistent with
the predictions, and accuracy above the majority share of the test rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_views
from tonality.functions.labels import has_text, label_floor
from tonality.operators.split import exact_split
from tonality.plans import duckdb_sql as D
from tonality.plans import jobs, text
from tonality.plans.inputs import reviews, stop_words


def _usable_binary_rows(spark, folder):
    return reviews(spark, folder).select(
        "review_id", "text", label_floor("sentiment").alias("label")
    ).where(has_text("text") & F.col("label").isin(0, 1))


def _test_majority_share(rows) -> float:
    test = exact_split(rows, 0.2, 42).where(F.col("split") == "test")
    counts = [r["n"] for r in test.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(counts) / sum(counts)


def test_model_comparison(spark, small_dir):
    rows = _usable_binary_rows(spark, small_dir)
    n = rows.count()
    out = {r["model"]: r for r in jobs.model_comparison(spark, small_dir).collect()}
    assert set(out) == {"hashed_logreg", "tfidf_logreg", "ngram_naive_bayes"}
    majority = _test_majority_share(rows)
    for r in out.values():
        assert r["n_test"] == math.ceil(0.2 * n)
        assert r["accuracy"] > majority
        if r["precision"] > 0 and r["recall"] > 0:
            harmonic = 2 * r["precision"] * r["recall"] / (r["precision"] + r["recall"])
            assert r["f1_score"] == pytest.approx(harmonic)


def test_text_classifier_logreg(spark, odd_dir):
    rows = _usable_binary_rows(spark, odd_dir)
    n = rows.count()
    r = jobs.text_classifier_logreg(spark, odd_dir).first()
    assert (r["n_train"], r["n_test"]) == (n - math.ceil(0.2 * n), math.ceil(0.2 * n))
    assert r["accuracy"] > _test_majority_share(rows)


def test_ngram_naive_bayes_job_report(spark, odd_dir):
    labelled = reviews(spark, odd_dir).select("review_id", "text", "sentiment")
    report = {r["row"]: r for r in jobs.ngram_naive_bayes_job(
        labelled, stop_words(spark, odd_dir)).collect()}
    n = labelled.select(label_floor("sentiment").alias("l"), "text").dropna().count()
    for row in ("accuracy", "macro avg", "weighted avg"):
        assert report[row]["support"] == math.ceil(0.2 * n)
    assert all(r["passed"] for r in report.values())
    assert report["accuracy"]["f1"] > 0.5


def test_accuracy_gate_fails_the_run(spark, odd_dir):
    labelled = reviews(spark, odd_dir).select("review_id", "text", "sentiment")
    with pytest.raises(jobs.AccuracyGateError):
        jobs.ngram_naive_bayes_job(labelled, stop_words(spark, odd_dir), min_accuracy=0.999)


def test_hashed_logreg_job_counts(spark, odd_dir):
    labelled = reviews(spark, odd_dir).select("review_id", "text", "sentiment")
    r = jobs.hashed_logreg_job(labelled, stop_words(spark, odd_dir)).first()
    con = duckdb_views(odd_dir)
    label = D.label_rescale("sentiment")
    n_rows, n_dropped, n_rejected = con.sql(
        f"SELECT count(*), count(*) FILTER (WHERE text IS NULL OR {label} IS NULL), "
        f"count(*) FILTER (WHERE text IS NOT NULL AND {label} NOT IN (0.0, 1.0)) "
        "FROM reviews").fetchall()[0]
    assert (r["n_rows"], r["n_dropped"], r["n_rejected"]) == (n_rows, n_dropped, n_rejected)
    assert r["n_usable"] == n_rows - n_dropped - n_rejected == r["n_train"] + r["n_test"]
    assert abs(r["n_test"] - 0.2 * r["n_usable"]) <= 4 * math.sqrt(0.16 * r["n_usable"]) + 1
    assert 0.5 < r["accuracy"] <= 1.0


def test_negation_ablation(spark, odd_dir):
    out = {r["variant"]: r for r in jobs.negation_ablation(spark, odd_dir).collect()}
    assert set(out) == {"remove_negations", "keep_negations"}
    n = reviews(spark, odd_dir).select(label_floor("sentiment").alias("l"), "text").where(
        has_text("text") & F.col("l").isNotNull()).count()
    for r in out.values():
        assert (r["n_train"], r["n_test"]) == (n - math.ceil(0.2 * n), math.ceil(0.2 * n))
        assert 0.0 <= r["recall_0"] <= 1.0 and 0.0 <= r["recall_1"] <= 1.0


def test_approximate_corpus_statistics(spark, odd_dir):
    con = duckdb_views(odd_dir)
    tok = f"list_filter({D.word_tokens('text')}, lambda x: NOT list_contains(sw.words, x))"
    uni, bi = con.sql(f"""
        WITH {D.stop_list_cte()},
        t AS (SELECT {tok} AS tok FROM reviews, sw WHERE text IS NOT NULL)
        SELECT (SELECT count(DISTINCT u) FROM (SELECT unnest(tok) AS u FROM t)),
               (SELECT count(DISTINCT b) FROM (SELECT unnest(list_transform(range(1, len(tok)),
                    lambda i: tok[i] || ' ' || tok[i + 1])) AS b FROM t))""").fetchall()[0]
    r = text.vocabulary_size_approx(spark, odd_dir).first()
    assert r["n_unigrams"] == pytest.approx(uni, rel=0.05)
    assert r["n_bigrams"] == pytest.approx(bi, rel=0.05)


def test_text_classifier_with_a_custom_vectorizer(spark, odd_dir):
    rows = _usable_binary_rows(spark, odd_dir)
    n = rows.count()
    r = jobs.text_classifier_custom_vectorizer(spark, odd_dir).first()
    assert (r["n_train"], r["n_test"]) == (n - math.ceil(0.2 * n), math.ceil(0.2 * n))
    assert r["accuracy"] > _test_majority_share(rows)


def test_hashed_logreg_score_incoming_laws(spark, odd_dir):
    from tonality.plans import models

    out = {r["incoming_id"]: r for r in models.hashed_logreg_score_incoming(spark, odd_dir).collect()}
    incoming = spark.read.parquet(f"{odd_dir}/incoming_reviews.parquet")
    texts = dict(incoming.select("incoming_id", "text").distinct().collect())
    assert set(out) == set(texts)
    by_text = {}
    for iid, r in out.items():
        assert r["prediction"] == (1 if r["probability"] > 0.5 else 0)
        by_text.setdefault(texts[iid], set()).add((r["probability"], r["prediction"]))
    assert all(len(v) == 1 for v in by_text.values())
    # Null text is scored as a review without tokens: the same output as an empty token list.
    if None in by_text and "   " in by_text:
        assert by_text[None] == by_text["   "]


def test_threshold_sweep_laws(spark, odd_dir):
    rows = jobs.threshold_sweep(spark, odd_dir).orderBy("threshold").collect()
    assert [r.threshold for r in rows] == [k / 10 for k in range(1, 10)]
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows}) == 1
    for a, b in zip(rows, rows[1:]):
        assert a.tp >= b.tp and a.fp >= b.fp
