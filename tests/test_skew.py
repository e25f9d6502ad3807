"""Skew-safe joins give the same rows as plain joins, with hot keys present."""

from __future__ import annotations

from collections import Counter

from tonality.operators.skew import hot_key_values, join_unique


def _sides(spark):
    # Made-up rows: one key holds half of the many side; nulls and unmatched keys included.
    many = [(i, "hot") for i in range(500)] + [(1000 + i, f"k{i % 90}") for i in range(480)]
    many += [(2000, None), (2001, "missing")]
    unique = [("hot", 1), ("k1", 2), ("k2", 3), (None, 4), ("only-here", 5)]
    return (spark.createDataFrame(many, "id long, key string"),
            spark.createDataFrame(unique, "key string, v int"))


def test_hot_key_values(spark):
    many, _ = _sides(spark)
    assert hot_key_values(many, "key", 0.1) == ["hot"]
    assert hot_key_values(many.where("key <> 'hot'"), "key", 0.5) == []


def test_join_unique_matches_plain_join(spark):
    many, unique = _sides(spark)
    for how in ("inner", "left"):
        got = Counter(tuple(r) for r in join_unique(many, unique, "key", how, share=0.1).collect())
        want = Counter(tuple(r) for r in many.join(unique, "key", how).collect())
        assert got == want
