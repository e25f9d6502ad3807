"""Typical reviews: groups of any size give the same choice, from tables no longer than the reviews."""

from __future__ import annotations

from tonality.functions.text import tokenize_words
from tonality.operators import products
from tonality.operators.features import fit_vocabulary

# Made up for this test.
REVIEWS = [(i, i % 3, 1 if i % 4 else -1, f"good lamp with bright light number{i % 7} and colour{i % 5}")
           for i in range(60)] + [(100, 9, 1, "long " * 60), (101, 9, -1, "!"), (102, 8, 1, "the only one")]


def test_typical_reviews_of_large_and_small_groups(spark, monkeypatch):
    docs = spark.createDataFrame(REVIEWS, "review_id long, product_id long, polarity int, text string")
    vocabulary, _ = fit_vocabulary(docs, tokenize_words("text"))
    stored, store = [], products.store_table

    def counted(df):
        table = store(df)
        stored.append(table.count())
        return table

    monkeypatch.setattr(products, "store_table", counted)
    found = sorted(products.typical_reviews(docs, vocabulary).collect())
    assert len(found) == 7 and (8, 1, 102) in [(r.product_id, r.polarity, r.review_id) for r in found]
    assert max(stored) <= len(REVIEWS)
    for large in (1, 12):
        others = sorted(products.typical_reviews(docs, vocabulary, large=large).collect())
        assert [r[:4] + r[5:] for r in others] == [r[:4] + r[5:] for r in found]
        assert all(abs(a.similarity - b.similarity) < 1e-9 for a, b in zip(others, found, strict=True))
