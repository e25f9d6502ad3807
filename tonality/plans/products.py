"""Jobs on what customers say about each product, with DuckDB reference statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.labels import polarity
from tonality.functions.text import tokenize_words
from tonality.operators import products
from tonality.operators.features import fit_vocabulary
from tonality.plans import duckdb_sql as D
from tonality.plans.inputs import reviews
from tonality.plans.text import TFIDF_FIT_TRANSFORM_SQL
from tonality.session import store_table


def _product_reviews(spark: SparkSession, root: str, *polarities: int) -> DataFrame:
    """One row per review with a product, a text and one of the polarities."""
    rows = reviews(spark, root).select("review_id", "product_id", "text",
                                       polarity("sentiment").alias("polarity"))
    return store_table(rows.where(F.col("product_id").isNotNull() & F.col("text").isNotNull()
                                  & F.col("polarity").isin(*polarities)).dropDuplicates(["review_id"]))


def product_complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each product's negative reviews apart from those of other products."""
    return products.complaint_terms(_product_reviews(spark, root, -1))


def product_typical_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The most typical short positive and negative review of each product, to quote on its page."""
    vocabulary, _ = fit_vocabulary(reviews(spark, root).where("text IS NOT NULL"), tokenize_words("text"))
    return products.typical_reviews(_product_reviews(spark, root, -1, 1), vocabulary)


_DOCS = f"""docs AS (
    SELECT DISTINCT review_id, product_id, text, {D.polarity("sentiment")} AS polarity FROM reviews
    WHERE product_id IS NOT NULL AND text IS NOT NULL AND {D.polarity("sentiment")} IN (-1, 1))"""

PRODUCT_COMPLAINT_TERMS_SQL = f"""
WITH {_DOCS},
bad AS (SELECT * FROM docs WHERE polarity = -1),
sizes AS (SELECT product_id, count(*) AS n_reviews, (SELECT count(*) FROM bad) AS n
          FROM bad GROUP BY product_id),
pairs AS (SELECT product_id, term, count(*) AS n_with
          FROM (SELECT product_id, unnest(list_distinct({D.word_tokens("text")})) AS term FROM bad)
          GROUP BY ALL),
tables AS (SELECT product_id, term, n_with, n_reviews, n - n_reviews AS others,
                  CAST(sum(n_with) OVER (PARTITION BY term) - n_with AS BIGINT) AS other_with
           FROM pairs JOIN sizes USING (product_id)),
cells AS (SELECT *, unnest([
              {{'o': n_with, 'r': n_reviews, 'c': n_with + other_with}},
              {{'o': other_with, 'r': others, 'c': n_with + other_with}},
              {{'o': n_reviews - n_with, 'r': n_reviews, 'c': n_reviews + others - n_with - other_with}},
              {{'o': others - other_with, 'r': others, 'c': n_reviews + others - n_with - other_with}}]) AS x
          FROM tables
          WHERE n_with >= 3 AND others > 0 AND n_with / n_reviews > other_with / others),
scored AS (SELECT product_id, term, n_with, n_reviews, other_with,
                  sum(CASE WHEN x.o > 0 THEN 2 * x.o * ln(x.o * (n_reviews + others) / (x.r * x.c)) ELSE 0 END)
                  AS score
           FROM cells GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (
           PARTITION BY product_id ORDER BY round(score, 9) DESC, encode(term)) AS INTEGER) AS rank,
       term, n_with, n_reviews, other_with, score
FROM scored QUALIFY rank <= 10
"""

PRODUCT_TYPICAL_REVIEWS_SQL = f"""
WITH {_DOCS},
weights AS (SELECT product_id, polarity, review_id, term, weight
            FROM ({TFIDF_FIT_TRANSFORM_SQL}) JOIN docs USING (review_id)),
centres AS (SELECT product_id, polarity, term, sum(weight) AS mass FROM weights GROUP BY ALL),
lengths AS (SELECT product_id, polarity, sqrt(sum(mass * mass)) AS length FROM centres GROUP BY ALL),
near AS (SELECT product_id, polarity, review_id, sum(weight * mass) / any_value(length) AS similarity
         FROM weights JOIN centres USING (product_id, polarity, term)
         JOIN lengths USING (product_id, polarity) GROUP BY ALL),
short AS (SELECT *, max(similarity) OVER (PARTITION BY product_id, polarity) AS best
          FROM near JOIN docs USING (product_id, polarity, review_id)
          WHERE len({D.word_tokens("text")}) BETWEEN 1 AND 50),
sizes AS (SELECT product_id, polarity, count(*) AS n_reviews FROM docs GROUP BY ALL)
SELECT product_id, polarity, review_id, text, similarity, n_reviews
FROM short JOIN sizes USING (product_id, polarity)
WHERE similarity >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY product_id, polarity ORDER BY review_id) = 1
"""
