"""Metrics from confusion counts against hand-computed values."""

from __future__ import annotations

import pytest

from tonality.operators import metrics


def _df(spark, pairs):
    return spark.createDataFrame(pairs, "label int, prediction int")


PAIRS = [(1, 1)] * 5 + [(0, 1)] * 2 + [(1, 0)] * 3 + [(0, 0)] * 4  # tp 5, fp 2, fn 3, tn 4


def test_binary_figures(spark):
    row = metrics.evaluate_binary(_df(spark, PAIRS)).first()
    assert row["accuracy"] == pytest.approx(9 / 14)
    assert row["precision"] == pytest.approx(5 / 7)
    assert row["recall"] == pytest.approx(5 / 8)
    assert row["f1_score"] == pytest.approx(10 / 15)
    cells = {(r["label"], r["prediction"]): r["n"]
             for r in metrics.binary_confusion(_df(spark, PAIRS)).collect()}
    assert cells == {(1, 1): 5, (0, 1): 2, (1, 0): 3, (0, 0): 4}


def test_zero_denominators_and_empty_input(spark):
    row = metrics.evaluate_binary(_df(spark, [(0, 0), (0, 0)])).first()
    assert (row["precision"], row["recall"], row["f1_score"], row["accuracy"]) == (0.0, 0.0, 0.0,
                                                                                   1.0)
    empty = spark.createDataFrame([], "label int, prediction int")
    assert metrics.accuracy(empty).first()["accuracy"] == 0.0
    cells = metrics.binary_confusion(empty).collect()
    assert sorted((r["label"], r["prediction"], r["n"]) for r in cells) == [
        (0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)]


def test_non_binary_labels_are_an_error(spark):
    with pytest.raises(Exception, match="binary metrics"):
        metrics.evaluate_binary(_df(spark, [(2, 1), (1, 1)])).collect()


def test_report_and_macro_f1(spark):
    # Label 2 only ever predicted: it is a class of the report with support 0.
    pairs = PAIRS + [(0, 2)]
    rows = {r["row"]: r for r in metrics.classification_report(_df(spark, pairs)).collect()}
    assert list(rows) == ["0", "1", "2", "accuracy", "macro avg", "weighted avg"]
    p0, r0 = 4 / 7, 4 / 7
    f0 = 2 * p0 * r0 / (p0 + r0)
    p1, r1, f1 = 5 / 7, 5 / 8, 10 / 15
    assert rows["0"]["precision"] == pytest.approx(p0) and rows["0"]["support"] == 7
    assert rows["2"]["precision"] == 0.0 and rows["2"]["support"] == 0
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["f1"] == pytest.approx(9 / 15)
    assert rows["macro avg"]["f1"] == pytest.approx((f0 + f1 + 0.0) / 3)
    assert rows["weighted avg"]["recall"] == pytest.approx((r0 * 7 + r1 * 8) / 15)
    assert all(rows[k]["support"] == 15 for k in ("accuracy", "macro avg", "weighted avg"))
    macro = metrics.macro_f1(_df(spark, pairs)).first()["macro_f1"]
    assert macro == pytest.approx((f0 + f1) / 3)


def test_majority_class_tie_goes_to_smaller_label(spark):
    df = spark.createDataFrame([(1,), (0,), (1,), (0,), (3,)], "label int")
    row = metrics.majority_class(df).first()
    assert (row["n_rows"], row["majority_label"], row["n_majority"]) == (5, 0, 2)
    assert row["share"] == pytest.approx(0.4)
