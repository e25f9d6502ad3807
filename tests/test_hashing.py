"""Hashed features against a brute-force recomputation with a plain-Python MurmurHash3."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.murmur import bucket
from tonality.operators.features import hashed_term_counts, token_buckets
from tonality.plans import text


def test_murmur_examples():
    assert [bucket(t) for t in ("good", "bad", "phone", "über", "")] == [6168, 7956, 1626, 2954,
                                                                         3372]


def test_spark_buckets_match_plain_hash(spark):
    tokens = ["good", "bad", "phone", "über", "", "it?", "ｆｕｌｌ", "i̇", "a" * 1000, "😀x"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = {r["token"]: r["bucket"] for r in token_buckets(df).collect()}
    assert got == {t: bucket(t) for t in tokens}


def test_collisions_add_up(spark):
    # Two different tokens in one bucket: their counts add.
    by_bucket = {}
    for i in range(50_000):
        by_bucket.setdefault(bucket(f"t{i}"), []).append(f"t{i}")
    pair = next(v[:2] for v in by_bucket.values() if len(v) >= 2)
    df = spark.createDataFrame([(1, [pair[0], pair[1], pair[0]])], "id long, tokens array<string>")
    rows = hashed_term_counts(df, ["id"], "tokens").collect()
    assert [(r["bucket"], r["tf"]) for r in rows] == [(bucket(pair[0]), 3.0)]


def _python_tokens(text_value: str, stop: set[str]) -> list[str]:
    low = text_value.lower()
    if low == "":
        return [""] if "" not in stop else []
    parts = low
    for ch in "\t\n\x0b\x0c\r":
        parts = parts.replace(ch, " ")
    toks = parts.split(" ")
    while toks and toks[-1] == "":
        toks.pop()
    if low.strip(" \t\n\x0b\x0c\r") == "" and low != "":
        toks = []
    return [t for t in toks if t not in stop]


@pytest.fixture(scope="module")
def odd_tables(odd_dir):
    reviews = pq.read_table(f"{odd_dir}/reviews.parquet").to_pylist()
    stop = {r["word"].lower() for r in pq.read_table(f"{odd_dir}/stop_words.parquet").to_pylist()}
    return reviews, stop


def test_hashing_tf_brute_force(spark, odd_dir, odd_tables):
    reviews, stop = odd_tables
    want = {}
    for r in {r["review_id"]: r for r in reviews}.values():
        if r["text"] is None:
            continue
        for b, c in Counter(bucket(t) for t in _python_tokens(r["text"], stop)).items():
            want[(r["review_id"], b)] = float(c)
    got = {(r["review_id"], r["bucket"]): r["tf"] for r in text.hashing_tf(spark, odd_dir).collect()}
    assert got == want


def test_hashed_idf_and_collisions_brute_force(spark, odd_dir, odd_tables):
    reviews, stop = odd_tables
    docs = [r for r in reviews if r["text"] is not None]
    n = len(docs)
    df = Counter()
    distinct = set()
    for r in docs:
        toks = _python_tokens(r["text"], stop)
        distinct.update(toks)
        df.update({bucket(t) for t in toks})
    idf_rows = text.hashed_idf_fit(spark, odd_dir).collect()
    assert len(idf_rows) == 10_000
    for row in idf_rows:
        assert row["df"] == df.get(row["bucket"], 0)
        assert row["idf"] == pytest.approx(math.log((n + 1) / (df.get(row["bucket"], 0) + 1)),
                                           rel=1e-12)
    per_bucket = Counter(bucket(t) for t in distinct)
    got = {r["bucket"]: r["n_tokens"] for r in text.hashing_collisions(spark, odd_dir).collect()}
    assert got == dict(per_bucket)


def test_hashed_tfidf_transform_brute_force(spark, odd_dir, odd_tables):
    reviews, stop = odd_tables
    docs = [r for r in reviews if r["text"] is not None]
    n = len(docs)
    df = Counter()
    for r in docs:
        df.update({bucket(t) for t in _python_tokens(r["text"], stop)})
    incoming = pq.read_table(f"{odd_dir}/incoming_reviews.parquet").to_pylist()
    want = {}
    for r in {r["incoming_id"]: r for r in incoming}.values():
        if r["text"] is None:
            continue
        for b, c in Counter(bucket(t) for t in _python_tokens(r["text"], stop)).items():
            want[(r["incoming_id"], b)] = c * math.log((n + 1) / (df.get(b, 0) + 1))
    got = {(r["incoming_id"], r["bucket"]): r["weight"]
           for r in text.hashed_tfidf_transform(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-12, abs=1e-12) for k, v in want.items())


def test_hashed_idf_with_a_dot_in_a_stop_word(spark):
    from tonality.functions.text import remove_stop_words, tokenize_whitespace
    from tonality.operators.features import fit_hashed_idf

    docs = spark.createDataFrame([("in the u.s. today",), ("today",)], "text string")
    tokens = remove_stop_words(tokenize_whitespace("text"), ["u.s.", "the"])
    table, n = fit_hashed_idf(docs, tokens)
    assert n == 2 and sorted(r.df for r in table.where("df > 0").collect()) == [1, 2]
