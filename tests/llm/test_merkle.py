"""Hash trees and proofs against plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tonality.llm.merkle import build_tree, fold_proof, prove_rows, row_digest


def _hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _top(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [_hex("".join(digests[k:k + 8])) for k in range(0, len(digests), 8)]
    return digests[0]


def _leaf(row: tuple) -> str:
    return _hex("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _root(rows: list[tuple]) -> str:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[1], []).append(_leaf(row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    return _top([_top(groups[g]) for g in names])


@pytest.mark.parametrize("count,groups", [(1, ["x"]), (700, ["en", "de", None, "é", "z"]),
                                          (6000, ["en"] * 40 + [f"g{k}" for k in range(20)])])
def test_every_row_is_proved(spark, count, groups):
    rnd = random.Random(count)
    rows = [(i * 7, rnd.choice(groups), None if i % 50 == 3 else f"text {i} é") for i in range(count)]
    if count == 700:                         # repeated rows, repeated ids, rows without an id
        rows += [rows[5], rows[5], (rows[6][0], rows[6][1], "other"), (None, "en", "a"), (None, None, "")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, root string").repartition(5)
    df = df.withColumn("digest", row_digest("doc_id", "lang", "root")).withColumnRenamed("root", "place")
    tree = build_tree(df, "doc_id", "lang", "digest")
    root, proved = _root(rows), prove_rows(tree).withColumn("folded", fold_proof("digest", "proof"))
    got = proved.collect()
    assert tree.root() == root and len(got) == len(rows)
    assert all(r.root == r.folded == root for r in got)
    assert sorted(map(_leaf, rows)) == sorted(r.digest for r in got)
    some = prove_rows(tree, tree.leaves.where("place % 13 = 1"))     # a part needs other nodes
    assert {(r.folded, r.root) for r in some.withColumn("folded", fold_proof("digest", "proof"))
            .collect()} <= {(root, root)}


def test_changed_rows_are_noticed(spark):
    df = spark.range(100).select("id", (F.col("id") % 3).cast("string").alias("part"))
    df = df.withColumn("digest", row_digest("id", "part"))
    proved = prove_rows(build_tree(df, "id", "part", "digest"))
    other = fold_proof(row_digest((F.col("id") + 1), "part"), "proof")
    assert proved.where(other == F.col("root")).count() == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, part string, digest string")
    tree = build_tree(df, "id", "part", "digest")
    assert tree.root() is None and prove_rows(tree).count() == 0
