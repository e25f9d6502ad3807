"""Shards that follow a Hilbert curve through several metadata columns.

Each column is cut into ranges of about equal counts, the ranges give every row a cell in a small
grid, and a Hilbert curve orders the cells so that neighbours on the curve are neighbours in
every column. Shards are runs of that order, so each covers a small box of values and a reader
that filters on any of the columns can skip most shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.common import settle

GRID_BITS = 4


def hilbert_position(cell: Sequence[int], bits: int = GRID_BITS) -> int:
    """Position of a cell, with coordinates below ``2 ** bits``, on the Hilbert curve."""
    x = list(cell)
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for i in range(len(x)):
            if x[i] >> level & 1:            # the curve runs backwards in this half
                x[0] ^= low
            else:                            # the curve's axes trade places
                swap = (x[0] ^ x[i]) & low
                x[0], x[i] = (x[0] ^ swap, x[i] ^ swap) if i else (x[0], x[i])
    position = parity = 0
    for level in reversed(range(bits)):      # undo the Gray code, most significant bit first
        for v in x:
            parity ^= v >> level & 1
            position = position << 1 | parity
    return position


def _number(df: DataFrame, name: str) -> Column:
    """The column as a number of the same order; strings by their first seven bytes."""
    kind = dict(df.dtypes)[name]
    if kind in ("string", "binary"):
        start = F.hex(F.substring(F.col(name).cast("binary"), 1, 7))
        return F.conv(F.rpad(start, 14, "0"), 16, 10).cast("double")
    return F.col(name).cast("long" if kind in ("date", "timestamp") else "double")


def hilbert_shards(df: DataFrame, dims: Sequence[str], shards: int, id_col: str = "doc_id",
                   ties: Sequence[str] = ()) -> DataFrame:
    """Give every row a ``shard`` and a gapless ``slot`` in it: the columns id, ties, shard, slot.

    Shard sizes differ by one row at most. Rows of one cell are ordered by ``ties`` and the id, so
    equal rows stay side by side. A null coordinate counts as the lowest. Range partitions split
    cells of any size, and only these narrow columns are moved. An empty table gives no rows.
    """
    steps = [k / (1 << GRID_BITS) for k in range(1, 1 << GRID_BITS)]
    numbers = df.select(F.col(id_col), *ties,
                        *[_number(df, d).alias(f"_axis{i}") for i, d in enumerate(dims)])
    axes = [f"_axis{i}" for i in range(len(dims))]
    cuts = numbers.agg(*[F.array_distinct(F.percentile_approx(a, steps, 10_000)).alias(a)
                         for a in axes]).first()

    def bin_of(axis: str) -> Column:
        ends = F.array(*map(F.lit, cuts[axis] or [])).cast("array<double>")
        return F.size(F.filter(ends, lambda end: end < F.col(axis)))

    # The curve as one constant array, addressed by the cell's coordinates.
    cells = product(range(1 << GRID_BITS), repeat=len(dims))
    curve = F.split(F.lit(",".join(str(hilbert_position(c)) for c in cells)), ",").cast("array<int>")
    cell = reduce(lambda at, axis: at * (1 << GRID_BITS) + bin_of(axis), axes, F.lit(0))
    order = ["_curve", *ties, id_col]
    placed = settle(
        numbers.select(id_col, *ties, F.get(curve, cell).alias("_curve"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select(id_col, *ties, F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row")))
    parts = placed.groupBy("_part").count()      # one row per partition
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    total = placed.count()
    rank = F.col("_before") + F.col("_row")
    ranked = placed.join(F.broadcast(parts), "_part").select(id_col, *ties, rank.alias("_rank"))
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    return (ranked.withColumn("shard", shard.cast("int"))
            .select(id_col, *ties, "shard",
                    (F.col("_rank") - first_rank("shard", total, shards)).alias("slot")))


def first_rank(shard: str, total: int, shards: int) -> Column:
    """The first of ``total`` ranks in a shard."""
    return F.expr(f"(bigint({shard}) * {total} + {shards - 1}) div {shards}")


def write_shards(df: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write whole rows as one Parquet folder per shard, in slot order."""
    (df.join(placed.select(id_col, "shard", "slot"), id_col)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
