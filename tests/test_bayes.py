"""Naive Bayes: many classes, and scores recomputed in plain Python."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tonality.operators.bayes import fit_naive_bayes


def test_more_than_a_thousand_classes(spark):
    classes = 1200
    train = spark.range(classes).select(
        F.col("id"), F.col("id").cast("int").alias("label"),
        F.array(F.lit("all"), F.concat(F.lit("w"), "id")).alias("terms"))
    model = fit_naive_bayes(train, "id", "label", "terms")
    assert len(model.classes) == classes and model.vocabulary_size == classes + 1
    new = spark.createDataFrame([(1, ["w17"]), (2, ["all", "w1100"]), (3, ["new"]), (4, None)],
                                "id long, terms array<string>")
    got = {r["id"]: r for r in model.score(new, "id", "terms").collect()}
    assert [got[i]["prediction"] for i in (1, 2, 3, 4)] == [17, 1100, 0, 0]
    assert all(len(r["scores"]) == classes for r in got.values())


def test_scores_against_plain_python(spark):
    docs = [(1, 0, ["a", "b", "b"]), (2, 0, ["a"]), (3, 1, ["b", "c"]), (4, 5, ["c", "c", "d"])]
    model = fit_naive_bayes(spark.createDataFrame(docs, "id long, label int, terms array<string>"),
                            "id", "label", "terms")
    df = Counter(t for _, _, terms in docs for t in set(terms))
    idf = {t: math.log((len(docs) + 1) / (n + 1)) + 1 for t, n in df.items()}

    def weights(terms):
        raw = {t: n * idf[t] for t, n in Counter(terms).items() if t in idf}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        return {t: x / norm for t, x in raw.items()}

    mass = {c: Counter() for c in (0, 1, 5)}
    for _, label, terms in docs:
        for t, x in weights(terms).items():
            mass[label][t] += x
    new = ["a", "c", "c", "unseen"]
    want = [math.log(sum(label == c for _, label, _ in docs) / len(docs)) + sum(
        x * math.log((m[t] + 1) / (sum(m.values()) + len(df))) for t, x in weights(new).items())
        for c, m in mass.items()]
    got = model.score(spark.createDataFrame([(9, new)], "id long, terms array<string>"),
                      "id", "terms").first()
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got["scores"], want, strict=True))
