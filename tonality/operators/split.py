"""Seeded train/test splits that do not depend on partitioning or row order.

``DataFrame.randomSplit`` draws per partition, so the same seed gives different test sets after a
repartition. Both splits here decide from a 64-bit hash of the seed and the row's own values.

* ``random_split``: each row is test with probability ``fraction``, independently.
* ``exact_split``: exactly ``ceil(fraction * n)`` rows are test: the rows with the smallest hash,
  which is a seeded uniform shuffle. Instead of a global sort (one task), rows are counted in 65,536
  hash-range buckets; whole buckets below the cut are test, whole buckets above it are train, and
  only the one bucket that straddles the cut is ranked. Exact copies share a hash, so that bucket is
  first collapsed to distinct rows with copy counts: even a row repeated a billion times is ranked
  as one row, and the cut may fall between its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 16
_UNIT = float(1 << 53)
_COPY_BLOCK = 100_000


def _row_hash(df: DataFrame, seed: int, cols: Sequence[str] | None) -> Column:
    keys = list(cols) if cols else df.columns
    return F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) for c in keys])


def random_split(df: DataFrame, fraction: float = 0.2, seed: int = 42,
                 cols: Sequence[str] | None = None, out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' with probability ``fraction`` per row, else 'train'. No shuffle."""
    uniform = F.col("_h").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(_UNIT)
    return (
        df.withColumn("_h", _row_hash(df, seed, cols))
        .withColumn(out, F.when(uniform < F.lit(fraction), F.lit("test")).otherwise(F.lit("train")))
        .drop("_h")
    )


def exact_split(df: DataFrame, fraction: float = 0.2, seed: int = 42,
                cols: Sequence[str] | None = None, out: str = "split") -> DataFrame:
    """Add ``out`` so that exactly ``ceil(fraction * n)`` of the n rows are 'test'.

    ``cols`` are the columns hashed to order rows (all columns by default). The input is read three
    times (histogram, bulk, boundary bucket); persist it first if it is expensive to recompute.
    """
    columns = df.columns
    keyed = df.withColumn("_h", _row_hash(df, seed, cols)).withColumn(
        "_b", F.shiftright(F.col("_h"), 64 - _BUCKET_BITS)
    )
    # Histogram of at most 65,536 rows: safe to rank in one task and to broadcast.
    ordered = Window.orderBy("_b")
    hist = (
        keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
        .withColumn("_before", F.coalesce(
            F.sum("_cnt").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_k", F.ceil(F.sum("_cnt").over(Window.partitionBy()) * F.lit(fraction)))
        .withColumn("_state", F.when(F.col("_before") + F.col("_cnt") <= F.col("_k"), F.lit("test"))
                    .when(F.col("_before") >= F.col("_k"), F.lit("train"))
                    .otherwise(F.lit("cut")))
        .select("_b", "_state", (F.col("_k") - F.col("_before")).alias("_need"))
    )
    tagged = keyed.join(F.broadcast(hist), "_b")
    bulk = tagged.where(F.col("_state") != "cut").select(
        *columns, F.col("_state").alias(out))

    # The straddling bucket: distinct rows with copy counts, ranked by (hash, values).
    cut = tagged.where(F.col("_state") == "cut")
    distinct_rows = cut.groupBy("_h", "_need", *columns).agg(F.count(F.lit(1)).alias("_copies"))
    rank = Window.partitionBy("_need").orderBy("_h", *columns)
    ranked = distinct_rows.withColumn(
        "_prior", F.coalesce(F.sum("_copies").over(rank.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)))
    n_test = F.least(F.greatest(F.col("_need") - F.col("_prior"), F.lit(0)), F.col("_copies"))
    boundary = (
        ranked.withColumn("_n_test", n_test)
        # Copies unfold in blocks that are dealt to all tasks, so no array grows with them.
        .withColumn("_block", F.explode(F.sequence(
            F.lit(1).cast("long"), F.col("_copies"), F.lit(_COPY_BLOCK).cast("long"))))
        .repartition("_h", "_block")
        .withColumn("_copy", F.explode(F.sequence(
            F.col("_block"), F.least(F.col("_block") + (_COPY_BLOCK - 1), F.col("_copies")))))
        .select(*columns, F.when(F.col("_copy") <= F.col("_n_test"), F.lit("test"))
                .otherwise(F.lit("train")).alias(out))
    )
    return bulk.unionByName(boundary)
