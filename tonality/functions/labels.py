"""Parsing of raw polarity labels and validity tests for review text.

Labelled exports carry polarity as free text: ``1``, ``-1.0``, `` 1``, ``+1``, ``NaN``, ``positive``,
``1,0``, ``?`` and out-of-range numbers all occur. Everything here is a plain Column expression, so
it stays inside whole-stage code generation and never raises on a dirty value (ANSI casts would).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that pandas' CSV reader turns into missing values by default; the quoted-CSV dialect
# and every "usable text" rule treat a field exactly equal to one of them as missing.
NA_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The six ASCII white-space characters: space, tab, LF, VT, FF, CR (Java regex syntax).
ASCII_SPACE = r"[ \t\n\x0B\f\r]"

# A decimal number with optional sign, fraction and exponent, surrounded by optional white space.
_DECIMAL = (
    rf"\A{ASCII_SPACE}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){ASCII_SPACE}*\z"
)

# Reasons a labelled review is unusable, in the order they are tested.
REJECTION_REASONS = (
    "null_text", "blank_text", "na_text", "null_label", "neutral_label", "out_of_range_label",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_sentiment(c: Column | str) -> Column:
    """The trimmed label read as a finite double; null for anything that is not a decimal number."""
    digits = F.regexp_extract(_col(c), _DECIMAL, 1)
    value = F.when(digits != "", digits.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def polarity(c: Column | str) -> Column:
    """The parsed label truncated toward zero as an int (null when unparseable or out of int range)."""
    return parsed_sentiment(c).try_cast("int")


def label_rescale(c: Column | str) -> Column:
    """(polarity + 1) / 2 as a double: -1 -> 0.0, 1 -> 1.0, neutral 0 -> 0.5 (true division)."""
    return (polarity(c).cast("double") + F.lit(1.0)) / F.lit(2.0)


def label_floor(c: Column | str) -> Column:
    """floor((x + 1) / 2) as an int, x the parsed label not truncated first: 0 -> 0, 2 -> 1."""
    return F.floor((parsed_sentiment(c) + F.lit(1.0)) / F.lit(2.0)).try_cast("int")


def is_na_marker(c: Column | str) -> Column:
    """True when the whole field equals one of the NA markers (case-sensitive)."""
    return _col(c).isin(list(NA_MARKERS))


def null_na_markers(c: Column | str) -> Column:
    """The field with empty strings and NA markers replaced by null."""
    col = _col(c)
    return F.when((col != "") & ~is_na_marker(col), col)


def is_blank(c: Column | str) -> Column:
    """True when nothing is left after removing ASCII white space (the empty string included)."""
    return _col(c).rlike(rf"\A{ASCII_SPACE}*\z")


def rejection_reason(text: Column | str, sentiment: Column | str) -> Column:
    """First reason a labelled review is unusable, or null when it has usable text and polarity ±1."""
    t = _col(text)
    p = polarity(sentiment)
    return (
        F.when(t.isNull(), F.lit("null_text"))
        .when(is_blank(t), F.lit("blank_text"))
        .when(is_na_marker(t), F.lit("na_text"))
        .when(p.isNull(), F.lit("null_label"))
        .when(p == 0, F.lit("neutral_label"))
        .when(~p.isin(-1, 1), F.lit("out_of_range_label"))
    )


def has_usable_text(text: Column | str) -> Column:
    """Text that is neither null, blank nor an NA marker."""
    t = _col(text)
    return t.isNotNull() & ~is_blank(t) & ~is_na_marker(t)


def has_text(text: Column | str) -> Column:
    """Text that is neither null nor an NA marker (blank text is kept)."""
    t = _col(text)
    return t.isNotNull() & ~is_na_marker(t)
