"""Sketches against their law, and near copies against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.test_corpus import _texts
from tonality.llm import minhash
from tonality.llm.minhash import EMPTY, GramSets, near_copies, sketch


def test_sketches_agree_as_often_as_sets_overlap():
    rng, agree = np.random.default_rng(1), []
    for _ in range(80):
        base = rng.integers(0, 1 << 62, 300).astype(np.uint64)
        sets = [np.concatenate([base[:240], base[240 + k:270 + k]]) for k in (0, 30)]
        a, b = sketch(GramSets(np.concatenate(sets), np.array([0, 270, 540])))
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - 0.8) < 0.015
    assert np.std(agree) < (0.8 * 0.2 / minhash.WIDTH) ** 0.5


def test_sketches_of_small_sets_are_full():
    first = np.array([0, 1, 1, 3, 8])
    got = sketch(GramSets(np.array([5, 5, 6, 1, 2, 3, 4, 5], np.uint64), first))
    assert ((got == EMPTY).sum(1) == [0, minhash.WIDTH, 0, 0]).all()
    assert set(got[0]) & set(got[2])


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd, base = random.Random(3), [f"w{k}" for k in range(150)]
    family = [" ".join(w if rnd.random() > changed else f"{w}x{rnd.random()}" for w in base)
              for changed in [0.08] * 60 + [0.03] * 60 + [0.2] * 60]
    return _texts() + family


@pytest.mark.parametrize("size,percent,block", [(2, 80, 1 << 20), (2, 80, 20_000), (5, 80, 1 << 20),
                                                (1, 90, 20_000)])
def test_near_copies_against_all_pairs(spark, monkeypatch, texts, size, percent, block):
    monkeypatch.setattr(minhash, "BLOCK_GRAMS", block)

    def grams(text):
        words = re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())
        n = min(size, max(len(words), 1))
        return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}

    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)],
                               "doc_id long, text string, grams string, n string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df, size, percent).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
