"""Helpers the corpus operators share: durable intermediate tables and row selection by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.session import checkpoint_dir, scratch_path

# Ids up to this number are sent to every task (16 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once, so later reads never recompute it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like ``settle``, as a compressed Parquet table: for intermediate results that hold text."""
    path = scratch_path(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with_ids(df: DataFrame, ids: DataFrame, id_col: str, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``id_col`` is (``keep``) or isn't in the settled table ``ids``.

    A counted, small id table is broadcast, so wide rows stay where they are. A larger one is
    joined by hash partitions of the id. Both give the same rows.
    """
    ids = ids.select(F.col(id_col)).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, id_col, "left_semi" if keep else "left_anti")


def number_rows(df: DataFrame, *order: str) -> DataFrame:
    """``df``, settled, with ``place``: each row's number from 0 in the order of some columns.

    Null comes first. Ranges of the order are sorted apart, and only their sizes (one row per
    partition) are added up in one place.
    """
    ordered = settle(settle(df).repartitionByRange(*order).sortWithinPartitions(*order))
    ordered = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id()
                             .bitwiseAND(F.lit((1 << 33) - 1)).alias("_at"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ordered.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return ordered.join(F.broadcast(before), "_part").select(
        *df.columns, (F.col("_before") + F.col("_at")).alias("place"))
