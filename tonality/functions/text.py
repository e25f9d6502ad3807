"""Tokenisers, stop-word filtering and n-grams as Column expressions.

Two tokenisers exist because the two model families were specified with different ones:

* ``tokenize_whitespace`` lower-cases and cuts at each ASCII white-space character, keeping
  punctuation attached (``"it?"`` is a token). Leading and interior empty tokens stay, trailing ones
  go, ``""`` gives ``[""]`` and white space alone gives ``[]``.
* ``tokenize_words`` lower-cases and keeps maximal runs of two or more Unicode letters, numbers or
  underscores. The character class is spelled with Unicode properties: Java's ``\\w`` is ASCII-only
  and would drop words such as ``über``.

All of them are SQL expressions, so they run in the JVM inside generated code, with no Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonality.functions.labels import ASCII_SPACE

WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_whitespace(c: Column | str) -> Column:
    """Lower-case and split on each ASCII white-space character; null text gives null."""
    lowered = F.lower(_col(c))
    trimmed = F.regexp_replace(lowered, rf"{ASCII_SPACE}+\z", "")
    return F.when(lowered.rlike(rf"\A{ASCII_SPACE}+\z"), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ASCII_SPACE, -1)
    )


def tokenize_words(c: Column | str) -> Column:
    """Lower-case and extract runs of two or more letters, numbers or underscores."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def remove_stop_words(tokens: Column | str, words: Sequence[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats; matching is on whole tokens.

    The list is inlined as a literal set, which the optimizer turns into a hash-set lookup, so the
    cost per token does not grow with the list.
    """
    stop = sorted(set(words))
    if not stop:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def contains_word(c: Column | str, words: Sequence[str]) -> Column:
    """Whether the lower-cased text holds one of the words (of a short list) as a word of its own.

    No letter, number or underscore may touch it. Unlike tokens, words may hold apostrophes.
    """
    quoted = "|".join(re.escape(w) for w in sorted(set(words)) if w)
    if not quoted:
        return F.lit(False)
    edge = r"[\p{L}\p{N}_]"
    return F.coalesce(F.lower(_col(c)).rlike(f"(?<!{edge})(?:{quoted})(?!{edge})"), F.lit(False))


def bigrams(tokens: Column | str) -> Column:
    """Adjacent token pairs joined by one space; arrays shorter than two give an empty array.

    The pairs zip the array without its last element with the array without its first, so the
    lambda never refers to ``tokens``: a lambda that indexed into it would re-evaluate the whole
    token expression (regex and stop-word filter) once per element, quadratic in the text length.
    """
    t = _col(tokens)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def ngram_terms(tokens: Column | str) -> Column:
    """Unigrams in order followed by bigrams in order (the 1-2-gram range).

    The tokens are bound to a lambda variable, so that they are computed once per text.
    """
    return F.transform(F.array(_col(tokens)), lambda t: F.concat(t, bigrams(t)))[0]
