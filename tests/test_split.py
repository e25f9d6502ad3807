"""Seeded splits: exact sizes, independence from partitioning, every row exactly once."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tonality.operators.split import exact_split, random_split
from tonality.plans import splits


def _rows(spark, n: int, copies_of_first: int = 0):
    # Made-up rows: ids with a few repeated exact copies and one hot repeated row.
    data = [(i, f"text {i % 97}", str((-1) ** i)) for i in range(n)]
    data += [(0, "text 0", "1")] * copies_of_first
    data += [(i, f"text {i % 97}", str((-1) ** i)) for i in range(0, n, 50)]
    return spark.createDataFrame(data, "review_id long, text string, sentiment string")


def _assignment(df):
    return sorted((r["review_id"], r["text"], r["split"]) for r in df.collect())


def test_exact_split_size_and_stability(spark):
    rows = _rows(spark, 2000, copies_of_first=300)
    n = rows.count()
    first = exact_split(rows, 0.2, 42)
    assert first.count() == n
    assert first.where(F.col("split") == "test").count() == math.ceil(0.2 * n)
    shuffled = exact_split(rows.repartition(7, "text").orderBy(F.rand(3)), 0.2, 42)
    assert Counter(_assignment(first)) == Counter(_assignment(shuffled))
    # Another seed gives another test set of the same size.
    other = exact_split(rows, 0.2, 7)
    assert other.where(F.col("split") == "test").count() == math.ceil(0.2 * n)
    assert Counter(_assignment(first)) != Counter(_assignment(other))


def test_exact_split_small_and_empty(spark):
    for n in (0, 1, 2, 5, 11):
        df = spark.createDataFrame([(i,) for i in range(n)], "review_id long")
        out = exact_split(df, 0.2, 42)
        assert out.count() == n
        assert out.where(F.col("split") == "test").count() == math.ceil(0.2 * n)


def test_exact_split_cut_inside_one_repeated_row(spark):
    # A single row repeated 10 times: exactly 2 copies go to test.
    df = spark.createDataFrame([(1, "same")] * 10, "review_id long, text string")
    out = exact_split(df, 0.2, 42)
    assert sorted(r["split"] for r in out.collect()) == ["test"] * 2 + ["train"] * 8


def test_random_split_bounds_and_stability(spark):
    rows = _rows(spark, 5000)
    n = rows.count()
    out = random_split(rows, 0.2, 42)
    k = out.where(F.col("split") == "test").count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    again = random_split(rows.repartition(5).orderBy(F.rand(1)), 0.2, 42)
    assert Counter(_assignment(out)) == Counter(_assignment(again))
    # Exact copies share a fate.
    per_row = Counter((r["review_id"], r["text"], r["split"]) for r in out.collect())
    ids = Counter((i, t) for i, t, _ in per_row)
    assert all(v == 1 for v in ids.values())


def test_split_jobs_on_odd_rows(spark, odd_dir):
    total = spark.read.parquet(f"{odd_dir}/reviews.parquet").count()
    exact = splits.split_exact(spark, odd_dir)
    assert exact.count() == total
    assert exact.where(F.col("split") == "test").count() == math.ceil(0.2 * total)
    rnd = splits.split_random(spark, odd_dir)
    assert rnd.count() == total
    k = rnd.where(F.col("split") == "test").count()
    assert abs(k - 0.2 * total) <= 4 * math.sqrt(0.16 * total) + 1


def test_exact_split_ignores_labels(spark, tmp_path):
    rows = spark.range(500).selectExpr("id AS review_id", "'t' AS text", "'1' AS sentiment")
    for name, df in (("a", rows), ("b", rows.withColumn("sentiment", F.lit("-1")))):
        df.write.parquet(str(tmp_path / name / "reviews.parquet"))
    first, second = (splits.split_exact(spark, str(tmp_path / name)).orderBy("review_id").collect()
                     for name in "ab")
    assert first == second
