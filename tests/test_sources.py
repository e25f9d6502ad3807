"""CSV readers and the gzip corpus writer: exact round trips of awkward made-up inputs."""

from __future__ import annotations

import csv
import gzip
import os

import pytest

from tonality.sources.corpus import compress_corpus, line_multiset
from tonality.sources.csv import read_labelled_csv, read_quoted_csv
from tonality.sources.stop_words import load_stop_words

# Made-up reviews with the faults exports carry: quotes, commas, blanks, tabs, NA markers, Unicode.
ROWS = [
    (1, 'Love it, "really"', "1"),
    (2, "  padded\tand tabbed  ", " 1"),
    (3, "NA", "-1 "),
    (4, None, "NaN"),
    (5, "", ""),
    (6, "naïve ＦＵＬＬ ﬁne 😀 &amp; <b>x</b>", "+1"),
    (7, " NA", "positive"),
    (8, "null", "1,0"),
    (9, "a,b,,c", None),
    (10, '""', "?"),
]
MULTILINE = [(11, "line one\r\nline two\n\nend", "1.0"), (12, 'quote "\n" inside', "-1.0")]


def _write(path: str, rows) -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(["review_id", "text", "sentiment"])
        for rid, text, label in rows:
            w.writerow([rid, "" if text is None else text, "" if label is None else label])


def test_plain_csv_round_trip(spark, tmp_path):
    folder = tmp_path / "plain"
    folder.mkdir()
    _write(str(folder / "part-0.csv"), ROWS[:5])
    _write(str(folder / "part-1.csv"), ROWS[5:])
    df = read_labelled_csv(spark, str(folder))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("review_id", "int"), ("text", "string"), ("sentiment", "string")]
    got = sorted(tuple(r) for r in df.collect())
    want = sorted((rid, text or None, label or None) for rid, text, label in ROWS)
    assert got == want


def test_quoted_csv_keeps_line_breaks_and_nulls_markers(spark, tmp_path):
    folder = tmp_path / "quoted"
    folder.mkdir()
    _write(str(folder / "part-0.csv"), ROWS + MULTILINE)
    df = read_quoted_csv(spark, str(folder))
    got = sorted(tuple(r) for r in df.collect())
    markers = {"NA", "null", "NaN", ""}

    def clean(v):
        return None if v is None or v in markers else v

    want = sorted((rid, clean(text), clean(label)) for rid, text, label in ROWS + MULTILINE)
    assert got == want


def test_corpus_gzip_keeps_every_line(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    shards = {
        "a.json": ['{"text": "caf\\u00e9", "url": "x.example"}', "", '{"text": "trunc',
                   '{"text": "crlf"}\r', '{"text": "utf8 é 😀"}', ""],
        "b.json": ['{"text": "caf\\u00e9", "url": "x.example"}', "inner\rcr", "two\r\r", "x" * 60_000],
    }
    for name, lines in shards.items():
        with open(src / name, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    dst = str(tmp_path / "out")
    back = compress_corpus(spark, str(src), dst)
    got = {r["value"]: r["copies"] for r in line_multiset(back).collect()}
    want = {}
    for lines in shards.values():
        for line in lines:
            key = line[:-1] if line.endswith("\r") else line
            want[key] = want.get(key, 0) + 1
    assert got == want
    parts = [p for p in os.listdir(dst) if p.endswith(".gz")]
    assert parts
    with gzip.open(os.path.join(dst, parts[0]), "rt", encoding="utf-8") as f:
        f.read()
    assert sorted(os.listdir(src)) == ["a.json", "b.json"]
    with pytest.raises(Exception):
        compress_corpus(spark, str(src), dst)
    compress_corpus(spark, str(src), dst, overwrite=True, num_shards=3)
    assert len([p for p in os.listdir(dst) if p.endswith(".gz")]) <= 3


def test_stop_words_loading(spark):
    table = spark.createDataFrame([("The", False), ("not", True), ("no", True), (None, False)],
                                  "word string, is_negation boolean")
    assert load_stop_words(table) == ["no", "not", "the"]
    assert load_stop_words(table, keep_negations=True) == ["the"]
