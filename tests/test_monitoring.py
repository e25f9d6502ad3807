"""Label audits, backtests, drift and tuning: models solved together against dense optima."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from tests.test_linear import dense_optimum
from tonality.functions.text import tokenize_words
from tonality.operators.linear import apply_hashed_logreg, fit_hashed_logreg
from tonality.operators.tuning import tune_hashed_logreg
from tonality.plans import models

WORDS = {1: "good great fine nice love".split(), 0: "bad poor awful broken hate".split()}
COMMON = "the box came with some words about it".split()


def _reviews(count: int, seed: int) -> list[tuple]:
    """Made-up reviews (id, text, label, written, ingested), some without text or known words."""
    rnd, day = random.Random(seed), dt.datetime(2024, 1, 1)
    out = []
    for i in range(count):
        label = int(rnd.random() < 0.6)
        tone = WORDS[label if rnd.random() < 0.85 else 1 - label]
        text = " ".join(rnd.choice(tone if rnd.random() < 0.3 else COMMON) for _ in range(rnd.randint(1, 12)))
        written = day + dt.timedelta(hours=rnd.randrange(24 * 400))
        out.append((i * 3, [text, "", None, f"only{i}"][0 if i % 20 else i // 20 % 4], label, written,
                    written + dt.timedelta(days=rnd.choice([0, 0, 1, 40]))))
    return out


SCHEMA = "review_id long, text string, label int, created_at timestamp, ingested_at timestamp"


def _margins(train: list[tuple], rows: list[tuple]) -> list[float]:
    """Margins of ``rows`` under the dense optimum of ``train``."""
    count = lambda text: Counter(re.findall(r"\w\w+", (text or "").lower()))
    df = Counter(t for r in train for t in count(r[1]))
    place = {t: k for k, t in enumerate(df)}

    def vector(text):
        v = np.zeros(len(df) + 1)
        for t, c in count(text).items():
            if t in df:
                v[place[t]] = c * (math.log((len(train) + 1) / (df[t] + 1)) + 1)
        v /= np.linalg.norm(v) or 1
        v[-1] = 1
        return v

    x = np.array([vector(r[1]) for r in train])
    w = dense_optimum(x, np.array([2.0 * r[2] - 1 for r in train]), np.ones(len(train)))
    return [float(vector(r[1]) @ w) for r in rows]


def test_settings_share_hashed_counts(spark, monkeypatch):
    train = spark.createDataFrame([((r[1] or "").split(), float(r[2]), r[0] % 2) for r in _reviews(120, 5)],
                                  "tokens array<string>, label double, fold int").cache()
    settings, hashed, transform = [(16, 0.1), (16, 0.01), (64, 0.1)], [], HashingTF.transform
    with monkeypatch.context() as patch:
        patch.setattr(HashingTF, "transform",
                      lambda self, *args: hashed.append(self.getNumFeatures()) or transform(self, *args))
        tuned = tune_hashed_logreg(train, settings, 2)
    assert hashed == [16, 64]

    def accuracy(model, docs):
        hit = (F.col("prediction") == F.col("label")).cast("int")
        return apply_hashed_logreg(model, docs).agg(F.avg(hit)).first()[0]

    means = [np.mean([accuracy(fit_hashed_logreg(train.where(F.col("fold") != k), num_buckets=buckets,
                                                 reg_param=strength), train.where(F.col("fold") == k))
                      for k in range(2)]) for buckets, strength in settings]
    assert tuned.avgMetrics == pytest.approx(means)
    buckets, strength = settings[int(np.argmax(means))]
    plain = fit_hashed_logreg(train, num_buckets=buckets, reg_param=strength)
    assert np.allclose(tuned.bestModel.stages[-1].coefficients.toArray(), plain.stages[-1].coefficients.toArray())
    assert accuracy(tuned.bestModel, train) == accuracy(plain, train)
