"""Column functions on hand-built rows, including the awkward ones the exports contain."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tonality.functions import labels as L
from tonality.functions import text as T


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("raw, polarity, rescaled, floored", [
    ("1", 1, 1.0, 1), (" 1", 1, 1.0, 1), ("+1", 1, 1.0, 1), ("1.0", 1, 1.0, 1),
    ("-1", -1, 0.0, 0), ("-1 ", -1, 0.0, 0), ("-1.0", -1, 0.0, 0),
    ("0", 0, 0.5, 0), ("0.0", 0, 0.5, 0), ("2", 2, 1.5, 1), ("-2", -2, -0.5, -1), ("5", 5, 3.0, 3),
    ("\t1\r\n", 1, 1.0, 1), ("1e0", 1, 1.0, 1), (".5", 0, 0.5, 0), ("-0.5", 0, 0.5, 0),
    ("positive", None, None, None), ("pos", None, None, None), ("", None, None, None),
    ("NA", None, None, None), ("NaN", None, None, None), ("nan", None, None, None),
    ("1,0", None, None, None), ("?", None, None, None), (None, None, None, None),
    ("Infinity", None, None, None), ("1e400", None, None, None), ("1 1", None, None, None),
    ("1 ", None, None, None),
])
def test_label_parsing(spark, raw, polarity, rescaled, floored):
    assert _one(spark, L.polarity("v"), raw) == polarity
    assert _one(spark, L.label_rescale("v"), raw) == rescaled
    assert _one(spark, L.label_floor("v"), raw) == floored


def test_floor_of_half_is_not_truncated(spark):
    # -0.5 + 1 = 0.5 -> floor(0.25) = 0; -1.5 parses to x = -1.5 -> floor(-0.25) = -1.
    assert _one(spark, L.label_floor("v"), "-1.5") == -1
    assert _one(spark, L.polarity("v"), "-1.5") == -1


@pytest.mark.parametrize("text, tokens", [
    ("", [""]),
    ("   ", []),
    (" lead\ttab", ["", "lead", "tab"]),
    ("Good  phone, isn't it?", ["good", "", "phone,", "isn't", "it?"]),
    ("a\x0bb\x0cc\rd\ne", ["a", "b", "c", "d", "e"]),
    ("no break zero​width", ["no break", "zero​width"]),
    ("trail  ", ["trail", " "]),
    ("İstanbul", ["i̇stanbul"]),
    ("x \n\n", ["x"]),
])
def test_tokenize_whitespace(spark, text, tokens):
    assert _one(spark, T.tokenize_whitespace("v"), text) == tokens


def test_tokenize_whitespace_null(spark):
    assert _one(spark, T.tokenize_whitespace("v"), None) is None


@pytest.mark.parametrize("text, tokens", [
    ("Good  phone, isn't it?", ["good", "phone", "isn", "it"]),
    ("Über café_2 x 42 3.5%", ["über", "café_2", "42"]),
    ("gr\u200beat", ["gr", "eat"]),
    ("", []),
    (" \t ", []),
    ("İstanbul", ["stanbul"]),
    ("ＦＵＬＬ width ﬁne", ["ｆｕｌｌ", "width", "ﬁne"]),
    ("cafe\u0301s", ["cafe"]),
    ("cafe\u0301st", ["cafe", "st"]),
])
def test_tokenize_words(spark, text, tokens):
    assert _one(spark, T.tokenize_words("v"), text) == tokens


def test_remove_stop_words_keeps_order_repeats_and_empty_tokens(spark):
    df = spark.createDataFrame([(["", "not", "good", "it?", "the", "good", ""],)], "t array<string>")
    out = df.select(T.remove_stop_words("t", ["the", "not", "it"]).alias("o")).first()["o"]
    assert out == ["", "good", "it?", "good", ""]
    assert df.select(T.remove_stop_words("t", []).alias("o")).first()["o"] == df.first()["t"]


@pytest.mark.parametrize("tokens, terms", [
    ([], []),
    (["a"], ["a"]),
    (["a", "b", "c"], ["a", "b", "c", "a b", "b c"]),
    (["x", "x"], ["x", "x", "x x"]),
])
def test_ngram_terms(spark, tokens, terms):
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    assert df.select(T.ngram_terms("t").alias("o")).first()["o"] == terms


def test_bigrams_bridge_removed_stop_words(spark):
    expr = T.ngram_terms(T.remove_stop_words(T.tokenize_words("v"), ["is", "the"]))
    assert _one(spark, expr, "Battery is the best") == ["battery", "best", "battery best"]


@pytest.mark.parametrize("text, blank, marker, usable", [
    (None, False, False, False), ("", True, False, False), (" \t\r\n\x0b\x0c", True, False, False),
    ("NA", False, True, False), (" NA", False, False, True), ("n/a", False, True, False),
    ("#N/A N/A", False, True, False), (" ", False, False, True), ("ok", False, False, True),
])
def test_text_validity(spark, text, blank, marker, usable):
    assert bool(_one(spark, L.is_blank("v"), text)) == blank
    assert bool(_one(spark, L.is_na_marker("v"), text)) == marker
    assert bool(_one(spark, L.has_usable_text("v"), text)) == usable


def test_null_na_markers(spark):
    df = spark.createDataFrame([("NA",), ("",), (" NA",), ("null",), ("na",)], "v string")
    out = [r["o"] for r in df.select(L.null_na_markers("v").alias("o")).collect()]
    assert out == [None, None, " NA", None, "na"]


def test_rejection_reason_order(spark):
    rows = [(None, "1"), ("  ", "x"), ("NA", "1"), ("ok", None), ("ok", "0"), ("ok", "2"),
            ("ok", "-1.0"), ("ok", "+1")]
    df = spark.createDataFrame(rows, "t string, s string")
    out = [r["r"] for r in df.select(L.rejection_reason("t", "s").alias("r")).collect()]
    assert out == ["null_text", "blank_text", "na_text", "null_label", "neutral_label",
                   "out_of_range_label", None, None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a b",)], "v string").select(
        T.ngram_terms(T.remove_stop_words(T.tokenize_words("v"), ["x"])).alias("t"),
        L.label_floor(F.lit("1")).alias("l"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
