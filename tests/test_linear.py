"""Logistic regression: the exact L2 solver against independent optimality checks, and the hashed
MLlib model against its laws."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import duckdb_views
from tests.murmur import bucket
from tonality.plans import duckdb_sql as D
from tonality.plans import models


def dense_optimum(x: np.ndarray, y: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Newton's method on 1/2 |w|^2 + sum c_i log(1 + exp(-y_i w.x_i)), bias column included."""
    w = np.zeros(x.shape[1])
    for _ in range(100):
        z = y * (x @ w)
        s = 1.0 / (1.0 + np.exp(-z))
        g = w + x.T @ (c * (s - 1.0) * y)
        if np.linalg.norm(g) < 1e-13:
            break
        h = np.eye(len(w)) + (x.T * (c * s * (1 - s))) @ x
        w -= np.linalg.solve(h, g)
    return w


@pytest.fixture(scope="module")
def word_training(odd_dir):
    """TF-IDF of the training rows computed independently in DuckDB: (doc, term, weight), labels,
    and the fitted vocabulary."""
    con = duckdb_views(odd_dir)
    ctes = models._naive_bayes_ctes("text IS NOT NULL AND label IN (0, 1)",
                                    D.word_tokens("text"))
    weights = con.sql(f"WITH {ctes} SELECT d, term, weight FROM w").fetchall()
    docs = dict(con.sql(f"WITH {ctes} SELECT d, label FROM train").fetchall())
    vocab = dict(con.sql(f"WITH {ctes} SELECT term, idf FROM vocab").fetchall())
    return weights, docs, vocab


def test_logreg_l2_fit_is_at_the_optimum(spark, odd_dir, word_training):
    weights, docs, vocab = word_training
    coef = {r["term"]: r["coefficient"] for r in models.logreg_l2_fit(spark, odd_dir).collect()}
    assert set(coef) == set(vocab) | {None}
    b = coef[None]
    margin = {d: b for d in docs}
    for d, t, w in weights:
        margin[d] += coef[t] * w
    ids = list(docs)
    y = np.array([2.0 * docs[d] - 1.0 for d in ids])
    z = np.array([margin[d] for d in ids])
    r = (1.0 / (1.0 + np.exp(-y * z)) - 1.0) * y
    resid = dict(zip(ids, r))
    grad = {t: coef[t] for t in vocab}
    for d, t, w in weights:
        grad[t] += resid[d] * w
    grad_b = b + r.sum()
    # The objective is 1-strongly convex, so the distance to the optimum is at most |gradient|.
    norm = math.sqrt(sum(g * g for g in grad.values()) + grad_b * grad_b)
    assert norm < 1e-4


def test_logreg_predict_uses_the_fitted_model(spark, odd_dir, word_training):
    _, _, vocab = word_training
    coef = {r["term"]: r["coefficient"] for r in models.logreg_l2_fit(spark, odd_dir).collect()}
    con = duckdb_views(odd_dir)
    tokens = dict(con.sql(
        f"SELECT DISTINCT incoming_id, {D.word_tokens('text')} FROM incoming_reviews").fetchall())
    got = {r["incoming_id"]: r for r in models.logreg_predict(spark, odd_dir).collect()}
    assert set(got) == set(tokens)
    for iid, toks in tokens.items():
        raw = {t: c * vocab[t] for t, c in Counter(toks or []).items() if t in vocab}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        margin = coef[None] + (sum(coef[t] * v for t, v in raw.items()) / norm if raw else 0.0)
        row = got[iid]
        assert row["margin"] == pytest.approx(margin, abs=1e-4, rel=1e-3)
        assert row["probability"] == pytest.approx(1 / (1 + math.exp(-row["margin"])), rel=1e-12)
        assert row["prediction"] == (1 if row["margin"] > 0 else 0)


def test_hashed_logreg_fit_laws(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/reviews.parquet").to_pylist()
    stop = {r["word"].lower() for r in pq.read_table(f"{odd_dir}/stop_words.parquet").to_pylist()}
    con = duckdb_views(odd_dir)
    labels = dict(con.sql(f"SELECT review_id, {D.label_rescale('sentiment')} FROM reviews "
                          "GROUP BY ALL").fetchall())
    train = [r for r in rows if r["text"] is not None and labels[r["review_id"]] in (0.0, 1.0)]
    counts = []
    for r in train:
        low = r["text"].lower()
        toks = [] if low and not low.strip(" \t\n\x0b\x0c\r") else low.translate(
            str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ")
        while len(toks) > 1 and toks[-1] == "":
            toks.pop()
        counts.append(Counter(bucket(t) for t in toks if t not in stop))
    n = len(train)
    df = Counter(b for c in counts for b in c)
    x = np.zeros((n, 10_000))
    for i, c in enumerate(counts):
        for b, k in c.items():
            x[i, b] = k * math.log((n + 1) / (df[b] + 1))
    y = np.array([labels[r["review_id"]] for r in train])
    coef = {r["bucket"]: r["coefficient"] for r in models.logreg_fit(spark, odd_dir).collect()}
    assert len(coef) == 10_001
    w = np.array([coef[j] for j in range(10_000)])
    sd = x.std(axis=0, ddof=1)
    assert np.all(w[sd == 0] == 0.0)
    z = x @ w + coef[None]
    loss = np.mean(np.logaddexp(0, z) - y * z) + 0.01 / 2 * np.sum((sd * w) ** 2)
    p = y.mean()
    intercept_only = -(p * math.log(p) + (1 - p) * math.log(1 - p))
    assert loss < intercept_only
