"""Model fitting and scoring jobs: Naive Bayes (words and 1-2-grams), hashed and exact L2
logistic regression, and the per-product summaries built on their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonality.functions import text as T
from tonality.operators import bayes, exact_logreg, linear
from tonality.plans import duckdb_sql as D
from tonality.plans.inputs import (
    binary_floor_rows,
    distinct_incoming,
    documents,
    floor_rows_with_text,
    incoming,
    rescaled_binary_rows,
    reviews,
    stop_words,
)

def word_terms():
    """Word tokens of the ``text`` column (built on call: a Column needs an active session)."""
    return T.tokenize_words("text")


def ngram_terms(words: list[str]):
    """Stop-filtered word unigrams followed by their bigrams."""
    return T.ngram_terms(T.remove_stop_words(T.tokenize_words("text"), words))


def word_naive_bayes(spark: SparkSession, root: str) -> bayes.NaiveBayesModel:
    """Naive Bayes on word TF-IDF over rows with text and label_floor 0 or 1."""
    docs = documents(binary_floor_rows(reviews(spark, root)))
    return bayes.fit_naive_bayes(docs, "review_id", "label", word_terms(), copies="copies")


def ngram_naive_bayes(spark: SparkSession, root: str,
                      keep_negations: bool = False) -> bayes.NaiveBayesModel:
    """Naive Bayes on stop-filtered 1-2-gram TF-IDF over rows with usable text and any label."""
    docs = documents(floor_rows_with_text(reviews(spark, root)))
    terms = ngram_terms(stop_words(spark, root, keep_negations))
    return bayes.fit_naive_bayes(docs, "review_id", "label", terms, copies="copies")


def naive_bayes_fit(spark: SparkSession, root: str) -> DataFrame:
    return word_naive_bayes(spark, root).log_theta_rows()


def naive_bayes_ngram_fit(spark: SparkSession, root: str) -> DataFrame:
    return ngram_naive_bayes(spark, root).log_theta_rows()


def _score_incoming(spark: SparkSession, root: str, model: bayes.NaiveBayesModel,
                    terms) -> DataFrame:
    docs = distinct_incoming(incoming(spark, root))
    return model.score(docs, "incoming_id", terms)


def naive_bayes_predict(spark: SparkSession, root: str) -> DataFrame:
    """Both class scores and the prediction for every distinct incoming review."""
    model = word_naive_bayes(spark, root)
    scored = _score_incoming(spark, root, model, word_terms())
    return scored.select(
        "incoming_id",
        *[F.col("scores")[i].alias(f"score_{c}") for i, c in enumerate(model.classes)],
        "prediction",
    )


def naive_bayes_score_incoming(spark: SparkSession, root: str) -> DataFrame:
    """1-2-gram Naive Bayes class and winning score for every distinct incoming review."""
    words = stop_words(spark, root)
    model = ngram_naive_bayes(spark, root)
    scored = _score_incoming(spark, root, model, ngram_terms(words))
    return bayes.winning_score(scored, "incoming_id")


def class_indicative_terms(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Top terms per class by log_theta(c, t) - log_theta(other, t) under word Naive Bayes."""
    model = word_naive_bayes(spark, root)
    if len(model.classes) != 2:
        raise ValueError("indicative terms need exactly two classes")
    ratios = model.terms.select(
        "term",
        F.inline(F.array(
            F.struct(F.lit(model.classes[0]).alias("label"),
                     (F.col("log_theta")[0] - F.col("log_theta")[1]).alias("log_ratio")),
            F.struct(F.lit(model.classes[1]).alias("label"),
                     (F.col("log_theta")[1] - F.col("log_theta")[0]).alias("log_ratio")),
        )),
    )
    # A top-k per class. Strings compare by UTF-8 bytes, which is code-point order. Spark plans
    # "row_number <= k" as a per-partition group limit first, so each class sends at most k rows
    # per task to the final window.
    ranked = ratios.withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("label").orderBy(F.col("log_ratio").desc(),
                                                F.col("term").cast("binary"))))
    return ranked.where(F.col("rank") <= top).select("label", "rank", "term", "log_ratio")


def product_predicted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Predicted positive share per product over distinct incoming reviews (word Naive Bayes)."""
    model = word_naive_bayes(spark, root)
    docs = distinct_incoming(incoming(spark, root), ("text", "product_id"))
    scored = model.score(docs, "incoming_id", word_terms())
    return (
        scored.join(docs.select("incoming_id", "product_id"), "incoming_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_incoming"),
             F.sum((F.col("prediction") == 1).cast("long")).alias("n_positive"))
        .withColumn("share_positive", F.col("n_positive") / F.col("n_incoming"))
    )


# ----------------------------------------------------------------------------------------------
# Logistic regression
# ----------------------------------------------------------------------------------------------

def _hashed_training(spark: SparkSession, root: str) -> DataFrame:
    words = stop_words(spark, root)
    return rescaled_binary_rows(reviews(spark, root)).select(
        T.remove_stop_words(T.tokenize_whitespace("text"), words).alias("tokens"), "label")


def logreg_fit(spark: SparkSession, root: str) -> DataFrame:
    """Hashed TF-IDF logistic regression coefficients per bucket, plus the intercept."""
    model = linear.fit_hashed_logreg(_hashed_training(spark, root))
    return linear.hashed_logreg_coefficients(spark, model)


def hashed_logreg_score_incoming(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 probability and prediction of the hashed model for every distinct incoming id."""
    words = stop_words(spark, root)
    model = linear.fit_hashed_logreg(_hashed_training(spark, root))
    docs = distinct_incoming(incoming(spark, root)).select(
        "incoming_id", T.remove_stop_words(T.tokenize_whitespace("text"), words).alias("tokens"))
    scored = linear.apply_hashed_logreg(model, docs)
    return scored.select("incoming_id", "probability",
                         F.col("prediction").cast("int").alias("prediction"))


def word_l2_logreg(spark: SparkSession, root: str) -> exact_logreg.LinearModel:
    """Exact L2 logistic regression (C = 1, penalised intercept) on word TF-IDF."""
    docs = documents(binary_floor_rows(reviews(spark, root)))
    return exact_logreg.fit_word_models(docs, "review_id", word_terms(), "label", [F.col("copies")])


def logreg_l2_fit(spark: SparkSession, root: str) -> DataFrame:
    return word_l2_logreg(spark, root).coefficients()


def logreg_predict(spark: SparkSession, root: str) -> DataFrame:
    model = word_l2_logreg(spark, root)
    docs = distinct_incoming(incoming(spark, root))
    return model.score(docs, "incoming_id", word_terms()).drop("n_terms", "n_known")


# ----------------------------------------------------------------------------------------------
# Reference statements in DuckDB SQL, over the tables as views; the tests compare each job with its
# statement. They state the model as one row per (class, vocabulary term), terms absent from a class
# included, which the Spark job keeps as one row per term with an array over the classes.
# ----------------------------------------------------------------------------------------------

_STOP_TOKENS = f"list_filter({D.word_tokens('text')}, lambda x: NOT list_contains(sw.words, x))"


def _naive_bayes_ctes(row_filter: str, tokens: str, terms: str = "tok") -> str:
    """CTEs ending in ``model(label, term, log_theta, log_prior)`` and ``vocab(term, df, idf)``.

    ``row_filter`` may use ``label`` (label_floor of the sentiment) and ``text``; each training row
    is its own document, repeats included.
    """
    return f"""
    {D.stop_list_cte()},
    labelled AS (SELECT text, {D.label_floor("sentiment")} AS label FROM reviews),
    train AS (SELECT d, label, {terms} AS terms
              FROM (SELECT row_number() OVER () AS d, label, {tokens} AS tok
                    FROM labelled, sw WHERE {row_filter})),
    n AS (SELECT count(*) AS n FROM train),
    classes AS (SELECT label, count(*) AS n_c FROM train GROUP BY label),
    tc AS (SELECT d, label, term, count(*) AS cnt
           FROM (SELECT d, label, unnest(terms) AS term FROM train) GROUP BY ALL),
    vocab AS (SELECT term, df, ln((n + 1) / (df + 1.0)) + 1 AS idf
              FROM (SELECT term, count(*) AS df FROM tc GROUP BY term), n),
    w AS (SELECT d, label, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY d)) AS weight
          FROM (SELECT d, label, term, cnt * idf AS raw FROM tc JOIN vocab USING (term))),
    mass AS (SELECT c.label, v.term, coalesce(sum(w.weight), 0) AS mass
             FROM classes c CROSS JOIN vocab v
             LEFT JOIN w ON w.label = c.label AND w.term = v.term
             GROUP BY c.label, v.term),
    total AS (SELECT label, sum(mass) AS total FROM mass GROUP BY label),
    model AS (SELECT m.label, m.term,
                     ln((m.mass + 1) / (t.total + (SELECT count(*) FROM vocab))) AS log_theta,
                     ln(c.n_c / n.n) AS log_prior
              FROM mass m JOIN total t USING (label) JOIN classes c USING (label), n)"""


def _score_ctes(tokens: str, terms: str = "tok") -> str:
    """CTEs ending in ``scores(incoming_id, label, score)`` for every distinct incoming id."""
    return f"""
    inc AS (SELECT DISTINCT incoming_id, text FROM incoming_reviews),
    ic AS (SELECT incoming_id, term, count(*) AS cnt
           FROM (SELECT incoming_id, unnest({terms}) AS term
                 FROM (SELECT incoming_id, {tokens} AS tok FROM inc, sw))
           GROUP BY ALL),
    raw AS (SELECT incoming_id, term, cnt * idf AS raw FROM ic JOIN vocab USING (term)),
    norms AS (SELECT incoming_id, sqrt(sum(raw * raw)) AS norm FROM raw GROUP BY incoming_id),
    sums AS (SELECT r.incoming_id, m.label, sum(r.raw / norms.norm * m.log_theta) AS s
             FROM raw r JOIN norms USING (incoming_id) JOIN model m USING (term) GROUP BY ALL),
    priors AS (SELECT DISTINCT label, log_prior FROM model),
    scores AS (SELECT i.incoming_id, p.label, p.log_prior + coalesce(sums.s, 0) AS score
               FROM inc i CROSS JOIN priors p
               LEFT JOIN sums ON sums.incoming_id = i.incoming_id AND sums.label = p.label)"""


_WORD_MODEL = _naive_bayes_ctes("text IS NOT NULL AND label IN (0, 1)", D.word_tokens("text"))
_NGRAM_MODEL = _naive_bayes_ctes(f"{D.has_text('text')} AND label IS NOT NULL", _STOP_TOKENS,
                                 D.with_bigrams("tok"))

_WORD_PREDICTIONS = f"""
SELECT incoming_id,
       max(score) FILTER (WHERE label = 0) AS score_0,
       max(score) FILTER (WHERE label = 1) AS score_1,
       CASE WHEN max(score) FILTER (WHERE label = 1) > max(score) FILTER (WHERE label = 0)
            THEN 1 ELSE 0 END AS prediction
FROM scores GROUP BY incoming_id"""

NAIVE_BAYES_FIT_SQL = f"""
WITH {_WORD_MODEL}
SELECT label, term, log_theta, log_prior FROM model
"""

NAIVE_BAYES_NGRAM_FIT_SQL = f"""
WITH {_NGRAM_MODEL}
SELECT label, term, log_theta, log_prior FROM model
"""

NAIVE_BAYES_PREDICT_SQL = f"""
WITH {_WORD_MODEL}, {_score_ctes(D.word_tokens("text"))}
{_WORD_PREDICTIONS}
"""

NAIVE_BAYES_SCORE_INCOMING_SQL = f"""
WITH {_NGRAM_MODEL}, {_score_ctes(_STOP_TOKENS, D.with_bigrams("tok"))}
SELECT incoming_id, CAST(arg_max(label, [score, -label]) AS INTEGER) AS prediction,
       max(score) AS score
FROM scores GROUP BY incoming_id
"""

CLASS_INDICATIVE_TERMS_SQL = f"""
WITH {_WORD_MODEL},
ratios AS (SELECT a.label, a.term, a.log_theta - b.log_theta AS log_ratio
           FROM model a JOIN model b ON a.term = b.term AND a.label <> b.label),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY log_ratio DESC, term) AS rank
           FROM ratios)
SELECT label, CAST(rank AS INTEGER) AS rank, term, log_ratio FROM ranked WHERE rank <= 20
"""

PRODUCT_PREDICTED_SENTIMENT_SQL = f"""
WITH {_WORD_MODEL}, {_score_ctes(D.word_tokens("text"))},
predictions AS ({_WORD_PREDICTIONS})
SELECT product_id, count(*) AS n_incoming, count(*) FILTER (WHERE prediction = 1) AS n_positive,
       count(*) FILTER (WHERE prediction = 1) / count(*) AS share_positive
FROM predictions JOIN (SELECT DISTINCT incoming_id, product_id FROM incoming_reviews) USING (incoming_id)
GROUP BY product_id
"""
