"""Tokenising and feature jobs over the review tables: tokens, n-grams, counts, vocabularies,
TF-IDF weights, hashed features and corpus statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions import text as T
from tonality.operators import corpus_stats, features
from tonality.plans import duckdb_sql as D
from tonality.plans.inputs import distinct_incoming, incoming, reviews, stop_words


def _distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    """One row per review_id with its text (partitioned on the id)."""
    return reviews(spark, root).groupBy("review_id").agg(F.any_value("text").alias("text"))


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_texts(spark, root).select(
        "review_id", T.tokenize_whitespace("text").alias("tokens"))


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_texts(spark, root).select(
        "review_id", T.tokenize_words("text").alias("tokens"))


def remove_stop_words(spark: SparkSession, root: str, keep_negations: bool = False) -> DataFrame:
    words = stop_words(spark, root, keep_negations)
    return (
        _distinct_texts(spark, root).where(F.col("text").isNotNull())
        .select("review_id", T.remove_stop_words(T.tokenize_whitespace("text"), words)
                .alias("tokens"))
    )


def ngram_range(spark: SparkSession, root: str) -> DataFrame:
    words = stop_words(spark, root)
    return (
        _distinct_texts(spark, root).where(F.col("text").isNotNull())
        .select("review_id", T.ngram_terms(T.remove_stop_words(T.tokenize_words("text"), words))
                .alias("terms"))
    )


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    docs = _distinct_texts(spark, root).where(F.col("text").isNotNull())
    return features.term_counts(docs, ["review_id"], T.tokenize_words("text"))


def _word_vocabulary(rev: DataFrame, terms) -> tuple[DataFrame, int]:
    docs = rev.where(F.col("text").isNotNull())
    return features.fit_vocabulary(docs, terms)


def vocabulary_fit(spark: SparkSession, root: str) -> DataFrame:
    """Every word term of all rows with text (repeats counted): ``term, df, idf``."""
    vocab, _ = _word_vocabulary(reviews(spark, root), T.tokenize_words("text"))
    return vocab


def tfidf_fit_transform(spark: SparkSession, root: str) -> DataFrame:
    """Unit-L2 word TF-IDF weights of each distinct review, vocabulary fitted on all rows."""
    rev = reviews(spark, root)
    vocab, _ = _word_vocabulary(rev, T.tokenize_words("text"))
    docs = _distinct_texts(spark, root).where(F.col("text").isNotNull())
    counts = features.term_counts(docs, ["review_id"], T.tokenize_words("text"))
    return features.normalised_weights(counts, vocab, ["review_id"])


def tfidf_transform(spark: SparkSession, root: str) -> DataFrame:
    """Incoming reviews weighted with the frozen vocabulary of the labelled reviews."""
    vocab, _ = _word_vocabulary(reviews(spark, root), T.tokenize_words("text"))
    docs = distinct_incoming(incoming(spark, root)).where(F.col("text").isNotNull())
    counts = features.term_counts(docs, ["incoming_id"], T.tokenize_words("text"))
    return features.normalised_weights(counts, vocab, ["incoming_id"])


def tfidf_ngram_stop(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF over stop-filtered 1-2-grams of the labelled reviews, one norm per review."""
    words = stop_words(spark, root)
    terms = T.ngram_terms(T.remove_stop_words(T.tokenize_words("text"), words))
    vocab, _ = _word_vocabulary(reviews(spark, root), terms)
    docs = _distinct_texts(spark, root).where(F.col("text").isNotNull())
    counts = features.term_counts(docs, ["review_id"], terms)
    return features.normalised_weights(counts, vocab, ["review_id"])


def _filtered_ws_tokens(spark: SparkSession, root: str):
    return T.remove_stop_words(T.tokenize_whitespace("text"), stop_words(spark, root))


def hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    docs = _distinct_texts(spark, root).where(F.col("text").isNotNull())
    return features.hashed_term_counts(docs, ["review_id"], _filtered_ws_tokens(spark, root))


def hashed_idf_fit(spark: SparkSession, root: str) -> DataFrame:
    docs = reviews(spark, root).where(F.col("text").isNotNull())
    table, _ = features.fit_hashed_idf(docs, _filtered_ws_tokens(spark, root))
    return table


def hashed_tfidf_transform(spark: SparkSession, root: str) -> DataFrame:
    """Hashed counts of incoming reviews times the bucket IDF of the labelled reviews."""
    tokens = _filtered_ws_tokens(spark, root)
    idf, _ = features.fit_hashed_idf(reviews(spark, root).where(F.col("text").isNotNull()), tokens)
    docs = distinct_incoming(incoming(spark, root)).where(F.col("text").isNotNull())
    counts = features.hashed_term_counts(docs, ["incoming_id"], tokens)
    # The IDF table has exactly one row per bucket (10,000): a fixed bound, safe to broadcast.
    return counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "incoming_id", "bucket", (F.col("tf") * F.col("idf")).alias("weight"))


def hashing_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stop-filtered white-space tokens per hash bucket."""
    rows = reviews(spark, root).where(F.col("text").isNotNull())
    tokens = rows.select(F.explode(_filtered_ws_tokens(spark, root)).alias("token")).distinct()
    return features.token_buckets(tokens).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_tokens"))


def vocabulary_size_approx(spark: SparkSession, root: str) -> DataFrame:
    words = stop_words(spark, root)
    rows = reviews(spark, root).where(F.col("text").isNotNull())
    return corpus_stats.distinct_term_estimates(
        rows, T.remove_stop_words(T.tokenize_words("text"), words))


def frequent_terms_approx(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    rows = reviews(spark, root).where(F.col("text").isNotNull())
    return corpus_stats.frequent_terms(rows, T.tokenize_words("text"), min_share)


# ----------------------------------------------------------------------------------------------
# Reference statements in DuckDB SQL, over the tables as views; the tests compare each job with its
# statement. Hash-bucket jobs have none: MurmurHash3 is checked in the tests against a plain Python
# implementation instead.
# ----------------------------------------------------------------------------------------------

# One row per distinct review with text.
_DISTINCT_TEXTS = "SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL"

# Stop-filtered word unigrams then bigrams, for a relation with ``text``.
_NGRAM_TOKENS = f"list_filter({D.word_tokens('text')}, lambda x: NOT list_contains(sw.words, x))"


def _vocabulary_ctes(tokens: str, terms: str = "tok") -> str:
    """CTEs ``docs``, ``n``, ``vocab(term, df, idf)`` over every reviews row with text.

    ``tokens`` is computed from ``text`` first; ``terms`` is then formed from that ``tok`` list, so
    a bigram expression does not re-evaluate the tokeniser for every element.
    """
    return f"""
    docs AS (SELECT d, {terms} AS terms
             FROM (SELECT row_number() OVER () AS d, {tokens} AS tok
                   FROM reviews, sw WHERE text IS NOT NULL)),
    n AS (SELECT count(*) AS n FROM docs),
    vocab AS (
        SELECT term, df, ln((n + 1) / (df + 1.0)) + 1 AS idf
        FROM (SELECT term, count(DISTINCT d) AS df
              FROM (SELECT d, unnest(terms) AS term FROM docs) GROUP BY term), n)"""


def _normalised(counts: str, id_col: str) -> str:
    return f"""
    SELECT {id_col}, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {id_col})) AS weight
    FROM (SELECT {id_col}, term, cnt * idf AS raw FROM ({counts}) JOIN vocab USING (term))"""


def _counts(source: str, id_col: str, tokens: str, terms: str = "tok") -> str:
    return f"""
    SELECT {id_col}, term, count(*) AS cnt
    FROM (SELECT {id_col}, unnest({terms}) AS term
          FROM (SELECT {id_col}, {tokens} AS tok FROM ({source}), sw))
    GROUP BY ALL"""


TOKENIZE_WHITESPACE_SQL = f"""
SELECT review_id, {D.whitespace_tokens("any_value(text)")} AS tokens FROM reviews GROUP BY review_id
"""

TOKENIZE_WORDS_SQL = f"""
SELECT review_id, {D.word_tokens("any_value(text)")} AS tokens FROM reviews GROUP BY review_id
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH {D.stop_list_cte()}
SELECT review_id,
       list_filter({D.whitespace_tokens("text")}, lambda x: NOT list_contains(sw.words, x)) AS tokens
FROM ({_DISTINCT_TEXTS}), sw
"""

NGRAM_RANGE_SQL = f"""
WITH {D.stop_list_cte()},
t AS (SELECT review_id, {_NGRAM_TOKENS} AS tok FROM ({_DISTINCT_TEXTS}), sw)
SELECT review_id, {D.with_bigrams("tok")} AS terms FROM t
"""

TERM_COUNTS_SQL = f"""
SELECT review_id, term, count(*) AS count
FROM (SELECT review_id, unnest({D.word_tokens("text")}) AS term FROM ({_DISTINCT_TEXTS}))
GROUP BY ALL
"""

VOCABULARY_FIT_SQL = f"""
WITH {D.stop_list_cte()}, {_vocabulary_ctes(D.word_tokens("text"))}
SELECT term, df, idf FROM vocab
"""

TFIDF_FIT_TRANSFORM_SQL = f"""
WITH {D.stop_list_cte()}, {_vocabulary_ctes(D.word_tokens("text"))}
{_normalised(_counts(_DISTINCT_TEXTS, "review_id", D.word_tokens("text")), "review_id")}
"""

TFIDF_TRANSFORM_SQL = f"""
WITH {D.stop_list_cte()}, {_vocabulary_ctes(D.word_tokens("text"))}
{_normalised(_counts(
    "SELECT DISTINCT incoming_id, text FROM incoming_reviews WHERE text IS NOT NULL",
    "incoming_id", D.word_tokens("text")), "incoming_id")}
"""

TFIDF_NGRAM_STOP_SQL = f"""
WITH {D.stop_list_cte()}, {_vocabulary_ctes(_NGRAM_TOKENS, D.with_bigrams("tok"))}
{_normalised(_counts(_DISTINCT_TEXTS, "review_id", _NGRAM_TOKENS, D.with_bigrams("tok")),
             "review_id")}
"""

FREQUENT_TERMS_APPROX_SQL = f"""
WITH {D.stop_list_cte()}, {_vocabulary_ctes(D.word_tokens("text"))}
SELECT term, CAST(df AS DOUBLE) AS df_estimate FROM vocab, n WHERE df >= n * 0.01
"""
