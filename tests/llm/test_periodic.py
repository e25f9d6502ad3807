"""Periodic runs against a scan of every period, on made-up words."""

from __future__ import annotations

import random

import numpy as np

from tonality.llm.bytetext import mix
from tonality.llm.periodic import find_runs, periodic_runs


def _scan(words: list) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(n // 4, 0, -1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found[start, i + q - start] = q
                start = None
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rnd = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rnd.randint(0, 6)):
            n, kinds = rnd.choice([0, 1, 5, 6, 7, 20, 60, 300]), rnd.choice([1, 2, 3, 10])
            text = [rnd.randrange(kinds) for _ in range(n)]
            if n > 5 and rnd.random() < 0.6:
                a = rnd.randrange(n)
                p = rnd.randint(1, max(1, (n - a) // 3))
                text[a:] = [text[a + i % p] for i in range(n - a)]
            texts.append(text)
        first = np.cumsum([0, *map(len, texts)])
        symbols = mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(1))
        want = [(i, *run) for i, t in enumerate(texts) for run in _scan(t)]
        assert [tuple(r) for r in find_runs(symbols, first).tolist()] == want


def test_runs_of_odd_rows(spark):
    texts = {1: None, 2: "", 3: " \t\n", 4: "no no no no no no", 5: "\x0bNo no no no no no ",
             6: "a b  a\nb a b a b end", 7: "x " * 70_000 + "y", 8: "no no no no no no", 9: "é " * 6}
    rows = [(i, t, "clash", "clash") for i, t in texts.items()]
    df = spark.createDataFrame([*rows, rows[3], (None, "b b b b b b", None, None)],
                               "doc_id long, text string, runs string, n_words string")
    got = periodic_runs(df).collect()
    assert len(got) == len(texts) + 2 and sum(r.doc_id == 4 for r in got) == 2
    by_id = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got}
    assert by_id == {
        1: (0, [], ""), 2: (0, [], ""), 3: (0, [], ""), 4: (6, [(0, 6, 1)], "no"),
        5: (6, [], "No no no no no no"), 6: (9, [(0, 8, 2)], "a b end"),
        7: (70_001, [(0, 70_000, 1)], "x y"), 8: (6, [(0, 6, 1)], "no"), 9: (6, [(0, 6, 1)], "é"),
        None: (6, [(0, 6, 1)], "b")}
    assert periodic_runs(df.limit(0)).count() == 0
