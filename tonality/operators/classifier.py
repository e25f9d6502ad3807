"""A text classifier over a pluggable vectoriser, with fit / predict / evaluate.

The vectoriser learns its features on the training documents and reuses them, frozen, on new ones.
Any object with ``fit(docs, id_col, text_col, copies) -> fitted`` works, where ``fitted`` has a
``vocabulary`` DataFrame (one row per feature, column ``term``) and ``transform(docs, id_col,
text_col) -> (id, term, weight)``. A vectoriser may also offer ``fit_transform``, which fits and
weights the training documents in one tokenising pass. The classifier on top is the exact L2
logistic regression (C = 1, penalised intercept) of ``tonality.operators.exact_logreg``, which
trains on a bounded number of documents.

Documents are rows with a unique id; training rows may carry a ``copies`` count for repeated
documents. ``fit`` returns a model and leaves its inputs untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.functions.text import tokenize_words
from tonality.operators import exact_logreg, features, metrics


@dataclass
class FittedTfidf:
    """Frozen vocabulary with smoothed IDF; ``transform`` drops unseen terms, then L2-normalises."""

    vocabulary: DataFrame
    n_docs: int
    terms: Callable[[Column], Column]
    hot_cut: int | None = None

    def __post_init__(self) -> None:
        # Computed once from the materialised vocabulary; every transform reuses it.
        self.hot_cut = features.hot_term_cut(self.vocabulary)

    def unpersist(self) -> None:
        self.vocabulary.unpersist()

    def transform(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        counts = features.term_counts(docs, [id_col], self.terms(F.col(text_col)))
        return features.normalised_weights(counts, self.vocabulary, [id_col], hot_cut=self.hot_cut)


class TfidfVectorizer:
    """TF-IDF with ``idf = ln((n + 1) / (df + 1)) + 1`` over the terms ``terms(text)`` yields."""

    def __init__(self, terms: Callable[[Column], Column] = tokenize_words):
        self.terms = terms

    def fit(self, docs: DataFrame, id_col: str, text_col: str,
            copies: str | None = None) -> FittedTfidf:
        vocab, n = features.fit_vocabulary(docs, self.terms(F.col(text_col)), copies)
        return FittedTfidf(vocab.persist(), n, self.terms)

    def fit_transform(self, docs: DataFrame, id_col: str, text_col: str,
                      copies: str | None = None) -> tuple[FittedTfidf, DataFrame, DataFrame]:
        """Fit on ``docs`` and weight the same documents, tokenising them once.

        Returns the fitted vectoriser, the training weights ``(id, term, weight)`` and the
        persisted per-document term counts both were derived from; unpersist those when done.
        """
        carry = [copies] if copies else []
        counts = features.term_counts(docs, [id_col], self.terms(F.col(text_col)), carry=carry)
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        n = features.count_documents(docs, copies)
        weight = F.col(copies) if copies else F.lit(1)
        vocab = (
            counts.groupBy("term").agg(F.sum(weight).cast("long").alias("df"))
            .withColumn("idf", features.smoothed_idf(F.col("df"), n))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        fitted = FittedTfidf(vocab, n, self.terms)
        weights = features.normalised_weights(counts, vocab, [id_col], hot_cut=fitted.hot_cut)
        return fitted, weights, counts


@dataclass
class TextClassifierModel:
    vectorizer: object
    model: exact_logreg.LinearModel

    def predict(self, docs: DataFrame, id_col: str = "review_id",
                text_col: str = "text") -> DataFrame:
        """``(id, margin, probability, prediction)`` for every document; class 1 when margin > 0."""
        weights = self.vectorizer.transform(docs, id_col, text_col)
        return self.model.score_weights(weights, docs, id_col)

    def unpersist(self) -> None:
        """Release the cached vocabulary."""
        if hasattr(self.vectorizer, "unpersist"):
            self.vectorizer.unpersist()

    @staticmethod
    def evaluate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
        """Accuracy and class-1 precision, recall and F1 (0 on zero denominators)."""
        return metrics.evaluate_binary(df, label, prediction)


class TextClassifier:
    """Vectoriser plus exact L2 logistic regression; binary labels 0 and 1."""

    def __init__(self, vectorizer=None, max_docs: int = exact_logreg.MAX_TRAINING_DOCS):
        self.vectorizer = vectorizer or TfidfVectorizer()
        self.max_docs = max_docs

    def fit(self, docs: DataFrame, id_col: str = "review_id", text_col: str = "text",
            label: str = "label", copies: str | None = None) -> TextClassifierModel:
        docs = exact_logreg.training_sample(docs, id_col, self.max_docs)
        cached = None
        if hasattr(self.vectorizer, "fit_transform"):
            fitted, weights, cached = self.vectorizer.fit_transform(docs, id_col, text_col, copies)
        else:
            fitted = self.vectorizer.fit(docs, id_col, text_col, copies)
            weights = fitted.transform(docs, id_col, text_col)
        model = exact_logreg.fit_weighted(weights, docs, fitted.vocabulary, id_col, label, copies)
        if cached is not None:
            cached.unpersist()
        return TextClassifierModel(fitted, model)
