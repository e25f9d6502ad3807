"""Term counts and weights on hand-built documents, with and without terms joined by broadcast."""

from __future__ import annotations

import math

import pytest

from tonality.operators import features


def test_documents_are_counted_on_their_own(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "a b", "b"]), (2, []), (3, None), (4, ["a"])],
                                 "id long, words array<string>")
    counts = features.term_counts(docs, ["id"], "words")
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "a b", 1), (1, "b", 3), (4, "a", 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_hot_term_cut_keeps_to_its_bound(spark):
    vocabulary = spark.createDataFrame([("a", 9), ("b", 8), ("c", 7), ("d", 1)], "term string, df long")
    assert [features.hot_term_cut(vocabulary, n) for n in (1, 2, 3, 4)] == [None, 8, 4, 1]
    assert features.hot_term_cut(vocabulary.limit(0)) is None


@pytest.mark.parametrize("cut", [None, 1, 2])
def test_weights_have_unit_norm_for_any_cut(spark, cut):
    counts = spark.createDataFrame([(1, "a", 3), (1, "b", 2), (1, "new", 5), (2, "b", 1)],
                                   "id long, term string, count long")
    vocabulary = spark.createDataFrame([("a", 2, 1.0), ("b", 1, 2.0)], "term string, df long, idf double")
    got = {(r.id, r.term): r.weight for r in
           features.normalised_weights(counts, vocabulary, ["id"], hot_cut=cut).collect()}
    assert got == pytest.approx({(1, "a"): 3 / math.sqrt(25), (1, "b"): 4 / math.sqrt(25), (2, "b"): 1.0})


@pytest.mark.parametrize("cut", [None, 1, 2])
def test_norms_cover_documents_with_known_terms(spark, cut):
    counts = spark.createDataFrame([(1, "a", 3), (1, "b", 2), (1, "new", 5), (2, "b", 1), (3, "new", 1)],
                                   "id long, term string, count long")
    vocabulary = spark.createDataFrame([("a", 2, 1.0), ("b", 1, 2.0)], "term string, df long, idf double")
    assert dict(map(tuple, features.document_norms(counts, vocabulary, ["id"], cut).collect())) == {1: 5, 2: 2}
