"""Shared row selections and document tables for the jobs.

Training rows keep repeats (a review exported twice counts twice). Work that is the same for every
copy (tokenising, weighting, scoring) runs once per distinct id: ``documents`` collapses copies
into one row with a ``copies`` column, and aggregates weight by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions.labels import has_text, label_floor, label_rescale
from tonality.operators.features import collapse_copies
from tonality.session import read_table
from tonality.sources.stop_words import load_stop_words


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def incoming(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incoming_reviews")


def stop_words(spark: SparkSession, root: str, keep_negations: bool = False) -> list[str]:
    return load_stop_words(read_table(spark, root, "stop_words"), keep_negations=keep_negations)


def binary_floor_rows(df: DataFrame) -> DataFrame:
    """Rows with non-null text and label_floor 0 or 1, as ``review_id, text, label``."""
    return (
        df.select("review_id", "text", label_floor("sentiment").alias("label"))
        .where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    )


def binary_floor_rows_with_text(df: DataFrame) -> DataFrame:
    """Rows whose text is neither null nor an NA marker and whose label_floor is 0 or 1."""
    return (
        df.select("review_id", "text", label_floor("sentiment").alias("label"))
        .where(has_text("text") & F.col("label").isin(0, 1))
    )


def floor_rows_with_text(df: DataFrame) -> DataFrame:
    """Rows whose text is neither null nor an NA marker and whose label_floor is not null."""
    return (
        df.select("review_id", "text", label_floor("sentiment").alias("label"))
        .where(has_text("text") & F.col("label").isNotNull())
    )


def rescaled_binary_rows(df: DataFrame) -> DataFrame:
    """Rows with non-null text whose label_rescale is 0.0 or 1.0."""
    return (
        df.select("review_id", "text", label_rescale("sentiment").alias("label"))
        .where(F.col("text").isNotNull() & F.col("label").isin(0.0, 1.0))
    )


def documents(rows: DataFrame, cols: tuple[str, ...] = ("text", "label")) -> DataFrame:
    """One row per review_id with ``copies``; partitioned on review_id for later per-id work."""
    return collapse_copies(rows, "review_id", list(cols))


def distinct_incoming(df: DataFrame, cols: tuple[str, ...] = ("text",)) -> DataFrame:
    """One row per incoming_id (redeliveries are exact copies)."""
    return df.groupBy("incoming_id").agg(*[F.any_value(c).alias(c) for c in cols])
