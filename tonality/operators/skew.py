"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. Joining many rows per key with a table of at
most one row per key (texts against a per-text summary, say) therefore puts a stock phrase held by a
third of all reviews into a single task. Here the keys holding at least ``share`` of the many-side
rows are found first: there are at most ``1 / share`` of them, a bound that holds whatever the data
size, so their rows of the one-row-per-key side can be broadcast. Rows of hot keys are joined by
broadcast, where they never move; all other rows go through an ordinary join in which no key holds
more than ``share`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_SHARE = 0.01


def hot_key_values(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Values of ``key`` held by at least ``share`` of the rows (at most ``1 / share`` values).

    One aggregation, combined map-side, so a hot key costs one partial count per task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col(key).isNotNull())
    stats = counts.agg(F.sum("_n").alias("total")).first()
    total = stats["total"] or 0
    if total == 0:
        return []
    limit = int(1 / share) + 1
    rows = counts.where(F.col("_n") >= F.lit(share * total)).select(key).limit(limit).collect()
    return [r[key] for r in rows]


def _is_hot(key: str, values: list) -> Column:
    return F.coalesce(F.col(key).isin(values), F.lit(False))


def join_unique(many: DataFrame, unique: DataFrame, key: str, how: str = "inner",
                share: float = HOT_KEY_SHARE) -> DataFrame:
    """``many.join(unique, key, how)`` where ``unique`` has at most one row per key.

    ``how`` is ``inner`` or ``left``. Rows whose key is hot in ``many`` are joined with the matching
    rows of ``unique`` by broadcast (at most ``1 / share`` rows); the rest by an ordinary join.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_unique supports inner and left joins")
    hot = hot_key_values(many, key, share)
    if not hot:
        return many.join(unique, key, how)
    is_hot = _is_hot(key, hot)
    hot_part = many.where(is_hot).join(F.broadcast(unique.where(is_hot)), key, how)
    cold_part = many.where(~is_hot).join(unique.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
