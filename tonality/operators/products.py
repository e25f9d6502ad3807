"""What reviews say about single products: typical complaints and typical reviews.

One product may hold a large share of all reviews. So reviews are first summed up per product and
term, and joins on such pairs ship the commonest ones to every task (``features.join_on_term``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonality.functions.text import tokenize_words
from tonality.operators.features import (
    document_norms,
    hot_term_cut,
    join_on_term,
    term_counts,
)
from tonality.operators.skew import join_unique
from tonality.session import store_table


def log_likelihood_ratio(inside: Column, inside_all: Column, outside: Column,
                         outside_all: Column) -> Column:
    """How surprising it is that a term's shares inside and outside a group differ (G-test).

    ``inside`` of ``inside_all`` documents hold the term, and ``outside`` of ``outside_all`` others.
    """
    total, held = inside_all + outside_all, inside + outside

    def cell(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / total
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (cell(inside, inside_all, held) + cell(inside_all - inside, inside_all, total - held)
                + cell(outside, outside_all, held)
                + cell(outside_all - outside, outside_all, total - held))


def complaint_terms(docs: DataFrame, top: int = 10, least: int = 3) -> DataFrame:
    """The ``top`` words that set each product's reviews apart from those of all other products.

    ``docs``: one row per negative review, with ``product_id`` and ``text``. A word needs ``least``
    reviews of the product, and a larger share there than elsewhere. Equal scores rank by word.
    """
    words = F.explode(F.array_distinct(tokenize_words("text"))).alias("term")
    pairs = store_table(docs.select("product_id", words).groupBy("product_id", "term")
                        .agg(F.count("*").alias("n_with")))
    terms = store_table(pairs.groupBy("term").agg(F.sum("n_with").alias("df")))
    products = store_table(docs.groupBy("product_id").agg(F.count("*").alias("n_reviews")))
    total = products.agg(F.coalesce(F.sum("n_reviews"), F.lit(0))).first()[0]
    others = F.lit(total) - F.col("n_reviews")
    held = join_on_term(pairs.where(F.col("n_with") >= least), terms, hot_term_cut(terms))
    scored = held.join(products, "product_id").withColumn(
        "other_with", F.col("df") - F.col("n_with")).where(
        F.col("n_with") / F.col("n_reviews") > F.try_divide("other_with", others)).withColumn(
        "score", log_likelihood_ratio(F.col("n_with"), F.col("n_reviews"), F.col("other_with"), others))
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), F.col("term").cast("binary"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "product_id", "rank", "term", "n_with", "n_reviews", "other_with", "score")


def typical_reviews(docs: DataFrame, vocabulary: DataFrame, longest: int = 50,
                    large: int = 100_000) -> DataFrame:
    """The short review nearest to the centre of each product's positive and negative reviews.

    ``docs``: one row per ``review_id``, with ``product_id``, ``polarity`` and ``text``. Reviews are
    unit TF-IDF vectors over ``vocabulary``, and a group's centre is their sum. Reviews of 1 to
    ``longest`` words can be chosen; of the nearest (within 1e-9) it is the one with the smallest id.
    Groups without a short review have no row.

    Texts are shuffled rather than weights, so that a group's reviews meet in one task. Only groups of
    ``large`` or more reviews are spread over all tasks and summed up per term.
    """
    group = F.concat_ws(":", "product_id", "polarity").alias("group")
    groups = store_table(docs.groupBy("product_id", "polarity", group).agg(F.count("*").alias("n_reviews")))
    spread = [r[0] for r in groups.where(F.col("n_reviews") >= large).select("group").collect()]
    total = groups.agg(F.coalesce(F.sum("n_reviews"), F.lit(0))).first()[0]
    parts = total // large + docs.sparkSession.sparkContext.defaultParallelism
    cut = hot_term_cut(vocabulary)
    norms = document_norms(term_counts(docs, ["review_id"], tokenize_words("text")), vocabulary,
                           ["review_id"], cut)
    texts = store_table(docs.select("review_id", group, "text").join(norms, "review_id"))

    def weights(some: DataFrame) -> DataFrame:
        carry = ["group", "norm", "short"]
        tokens = some.withColumn("words", tokenize_words("text")).withColumn(
            "short", F.size("words") <= longest)
        return join_on_term(term_counts(tokens, ["review_id"], "words", carry), vocabulary, cut).withColumn(
            "weight", F.col("count") * F.col("idf") / F.col("norm")).select(
            "review_id", "group", "short", "term", "weight")

    def similar(rows: DataFrame) -> DataFrame:
        return rows.groupBy("group", "review_id", "short").agg(
            F.sum(F.col("weight") * F.col("mass")).alias("dot"))

    near = similar(weights(texts.where(~F.col("group").isin(spread)).repartition(parts, "group")).withColumn(
        "mass", F.sum("weight").over(Window.partitionBy("group", "term"))))
    if spread:
        pairs = store_table(weights(texts.where(F.col("group").isin(spread))).withColumn(
            "term", F.struct("group", "term")))
        centres = store_table(pairs.groupBy("term").agg(
            F.sum("weight").alias("mass"), F.count("*").alias("df")))
        near = near.unionByName(similar(join_on_term(pairs, centres, hot_term_cut(centres))))
    near = store_table(near)
    # A centre's squared length is the sum of its products with the group's reviews.
    nearest = near.groupBy("group").agg(F.sqrt(F.sum("dot")).alias("length"),
                                        F.max(F.when(F.col("short"), F.col("dot"))).alias("best"))
    chosen = join_unique(near.where("short"), nearest, "group").where(
        F.col("dot") / F.col("length") >= F.col("best") / F.col("length") - 1e-9).groupBy("group").agg(
        F.min(F.struct("review_id", (F.col("dot") / F.col("length")).alias("similarity"))).alias("pick"))
    return chosen.select("group", "pick.*").join(groups, "group").join(
        docs.select("review_id", "text"), "review_id").select(
        "product_id", "polarity", "review_id", "text", "similarity", "n_reviews")
