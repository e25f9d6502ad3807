"""Multinomial Naive Bayes over TF-IDF weights, fitted and applied with DataFrame aggregations.

Definitions (smoothing ``alpha``, default 1):

* ``log_prior(c) = ln(n_c / n)``: the plain class share. MLlib's ``NaiveBayes`` smooths the prior to
  ``(n_c + 1) / (n + K)``, which is why the model is written out here rather than called.
* ``mass(c, t)`` sums the weights of term ``t`` over class-``c`` documents (weights, not counts).
* ``log_theta(c, t) = ln((mass(c, t) + alpha) / (sum_t mass(c, t) + alpha * V))`` over the whole
  vocabulary, so a term never seen in a class still has a finite likelihood.
* ``score(d, c) = log_prior(c) + sum_t weight(d, t) * log_theta(c, t)``; the prediction is the class
  with the highest score, ties going to the smallest label. A document with no known term keeps
  the priors.

Masses are summed as rows of ``(class, term)``, so any number of classes can be fitted. The model
keeps one row per term with its IDF and an array of ``log_theta`` in class order, so scoring is a
single join on the term followed by one aggregation per document. Since ``weight = raw / ||raw||``,
the per-document sums are taken over raw ``count x idf`` values and divided by the norm afterwards;
no window over documents is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.session import checkpoint_dir

from tonality.operators.features import (
    MAX_HOT_TERMS,
    document_norms,
    hot_term_cut,
    join_on_term,
    smoothed_idf,
    term_counts,
)


def _array(values: Sequence[int | float]) -> Column:
    return F.array(*map(F.lit, values))


@dataclass
class NaiveBayesModel:
    """Fitted model: class labels and priors (driver side, one value per class) and the term table."""

    classes: list[int]
    class_counts: list[int]
    log_priors: list[float]
    terms: DataFrame          # term, df, idf, log_theta array<double> in class order
    vocabulary_size: int
    n_docs: int
    hot_cut: int | None = None   # document frequency from which terms are joined by broadcast

    def log_theta_rows(self) -> DataFrame:
        """One row per (class, term): ``label, term, log_theta, log_prior``."""
        classes, priors = _array(self.classes), _array(self.log_priors)
        return self.terms.select(
            "term", F.posexplode("log_theta").alias("_pos", "log_theta")
        ).select(
            F.element_at(classes, F.col("_pos") + 1).alias("label"),
            "term",
            "log_theta",
            F.element_at(priors, F.col("_pos") + 1).alias("log_prior"),
        )

    def score(self, docs: DataFrame, id_col: str, terms: str | Column) -> DataFrame:
        """``(id, scores array<double>, prediction)`` for every row of ``docs`` (unique ids).

        Terms outside the vocabulary are dropped before normalising; documents with null text or
        no known term are scored from the priors.
        """
        counts = term_counts(docs, [id_col], terms)
        joined = join_on_term(counts, self.terms, self.hot_cut).withColumn(
            "_raw", F.col("count") * F.col("idf"))
        # One running sum per class is combined before and after the shuffle, however long the text.
        sums = joined.groupBy(id_col).agg(
            F.sum(F.col("_raw") * F.col("_raw")).alias("_ss"),
            *[F.sum(F.col("_raw") * F.get("log_theta", F.lit(k))).alias(f"_sum{k}")
              for k in range(len(self.classes))],
        )
        scored = docs.select(id_col).join(sums, id_col, "left")
        norm = F.sqrt(F.col("_ss"))
        scores = F.array(*[F.lit(prior) + F.coalesce(F.col(f"_sum{k}") / norm, F.lit(0.0))
                           for k, prior in enumerate(self.log_priors)])
        classes = _array(self.classes)
        return scored.select(id_col, scores.alias("scores")).withColumn(
            "prediction",
            F.element_at(classes, F.array_position("scores", F.array_max("scores")).cast("int")),
        )

    def unpersist(self) -> None:
        self.terms.unpersist()


def _class_counts(docs: DataFrame, label: str, copies: str | None) -> list[tuple[int, int]]:
    weight = F.col(copies) if copies else F.lit(1)
    rows = (
        docs.groupBy(label).agg(F.sum(weight).cast("long").alias("n"))
        .orderBy(label).collect()
    )
    if any(r[0] is None for r in rows):
        raise ValueError(f"column {label!r} holds nulls; drop unlabelled rows before fitting")
    return [(int(r[0]), int(r[1])) for r in rows]


def fit_naive_bayes(docs: DataFrame, id_col: str, label: str, terms: str | Column,
                    copies: str | None = None, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit on one row per document: ``id_col`` unique, ``label`` an int class, ``terms`` an array.

    ``copies`` (optional) says how many identical documents each row stands for; priors, document
    frequencies and term masses all count them. The vocabulary and IDF are learned here too.
    """
    counted = _class_counts(docs, label, copies)
    if not counted:
        raise ValueError("no training documents")
    classes = [c for c, _ in counted]
    n_docs = sum(n for _, n in counted)
    carry = [label] + ([copies] if copies else [])
    # Documents are tokenised once: the vocabulary and the weights both read these counts.
    counts = term_counts(docs, [id_col], terms, carry=carry).persist(StorageLevel.MEMORY_AND_DISK)
    # Document frequency straight from the per-document counts: one row per (document, term).
    weight = F.col(copies) if copies else F.lit(1)
    vocab = counts.groupBy("term").agg(F.sum(weight).cast("long").alias("df")).withColumn(
        "idf", smoothed_idf(F.col("df"), n_docs)).persist(StorageLevel.MEMORY_AND_DISK)
    # A term's idf is the same in all documents, so it multiplies the sums rather than every count.
    norms = document_norms(counts, vocab, [id_col])
    mass = (
        counts.join(norms.hint("shuffle_hash"), id_col)
        .groupBy("term", F.col(label).cast("long").alias("_class"))
        .agg(F.sum(F.col("count") / F.col("norm") * weight).alias("_sum"))
        .join(vocab, "term").select("term", "_class", (F.col("_sum") * F.col("idf")).alias("_mass"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    totals = {r["_class"]: r["total"] for r in
              mass.groupBy("_class").agg(F.sum("_mass").alias("total")).collect()}
    v = vocab.count()
    counts.unpersist()
    if v == 0:
        mass.unpersist()
        vocab.unpersist()
        raise ValueError("empty vocabulary: no training document has a term")
    by_class = mass.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("_class", "_mass"))).alias("_masses"))
    log_theta = F.zip_with(
        _array(classes).cast("array<long>"),
        _array([totals.get(c, 0.0) + alpha * v for c in classes]),
        lambda c, total: F.log(
            (F.coalesce(F.try_element_at("_masses", c), F.lit(0.0)) + F.lit(alpha)) / total))
    # The fitted table is written to the checkpoint folder: scoring jobs and streams read it
    # without holding cache, and a lost executor re-reads it rather than refitting.
    checkpoint_dir(docs.sparkSession)
    table = by_class.join(vocab, "term").select(
        "term", "df", "idf", log_theta.alias("log_theta")).checkpoint()
    mass.unpersist()
    vocab.unpersist()
    priors = [math.log(n / n_docs) for _, n in counted]
    return NaiveBayesModel(classes, [n for _, n in counted], priors, table, v, n_docs,
                           hot_term_cut(table, 4 * MAX_HOT_TERMS // (len(classes) + 3)))


def winning_score(scored: DataFrame, id_col: str) -> DataFrame:
    """``(id, prediction, score)`` with the score of the winning class."""
    return scored.select(id_col, "prediction", F.array_max("scores").alias("score"))
