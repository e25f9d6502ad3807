"""Corpus statistics used to size feature spaces: distinct terms and frequent terms.

``distinct_term_estimates`` uses HyperLogLog++ (``approx_count_distinct``) with a 1% relative
standard deviation: memory per task is a few kilobytes whatever the vocabulary size, where an exact
count would shuffle every distinct term.

``frequent_terms`` reports terms present in at least a given share of documents. Document
frequencies are exact (each document contributes its distinct terms once, partially aggregated
before the shuffle), so the estimates it returns carry no error; only terms at or above the
threshold are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.functions.text import bigrams


def distinct_term_estimates(docs: DataFrame, tokens: str | Column, rsd: float = 0.01) -> DataFrame:
    """One row: ``n_unigrams, n_bigrams`` estimated distinct counts over the token arrays."""
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    tagged = F.concat(
        F.transform(tok, lambda x: F.struct(F.lit(1).alias("n"), x.alias("term"))),
        F.transform(bigrams(tok), lambda x: F.struct(F.lit(2).alias("n"), x.alias("term"))),
    )
    exploded = docs.select(F.inline(tagged))
    return exploded.agg(
        F.approx_count_distinct(F.when(F.col("n") == 1, F.col("term")), rsd).cast("double")
        .alias("n_unigrams"),
        F.approx_count_distinct(F.when(F.col("n") == 2, F.col("term")), rsd).cast("double")
        .alias("n_bigrams"),
    )


def frequent_terms(docs: DataFrame, tokens: str | Column, min_share: float = 0.01) -> DataFrame:
    """``(term, df_estimate)`` for terms in at least ``min_share`` of the documents (rows)."""
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    per_term = docs.select(F.explode(F.array_distinct(tok)).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"))
    n_docs = docs.count()
    return per_term.where(F.col("df") >= F.lit(n_docs * min_share)).select(
        "term", F.col("df").cast("double").alias("df_estimate"))
