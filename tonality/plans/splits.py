"""Seeded train/test assignment of every labelled row (repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonality.operators.split import exact_split, random_split
from tonality.plans.inputs import reviews


def split_random(spark: SparkSession, root: str, fraction: float = 0.2,
                 seed: int = 42) -> DataFrame:
    return random_split(reviews(spark, root), fraction, seed).select("review_id", "split")


def split_exact(spark: SparkSession, root: str, fraction: float = 0.2,
                seed: int = 42) -> DataFrame:
    """The label takes no part in the order, so correcting one never moves its row."""
    rows = reviews(spark, root)
    order = [c for c in rows.columns if c != "sentiment"]
    return exact_split(rows, fraction, seed, cols=order).select("review_id", "split")
