"""Stop-word lists read from a table.

The list is inlined into the token filter as a literal set: a stop list is a table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_stop_words(table: DataFrame, keep_negations: bool = False, word: str = "word",
                    negation: str = "is_negation") -> list[str]:
    """Lower-cased stop words; with ``keep_negations`` the words flagged as negations are left out."""
    rows = table.where(F.col(word).isNotNull())
    if keep_negations:
        rows = rows.where(~F.coalesce(F.col(negation), F.lit(False)))
    return _lowered(rows, word)


def load_negations(table: DataFrame, word: str = "word", negation: str = "is_negation") -> list[str]:
    """Lower-cased stop words flagged as negations."""
    return _lowered(table.where(F.col(word).isNotNull() & F.col(negation)), word)


def _lowered(rows: DataFrame, word: str) -> list[str]:
    return sorted(r["w"] for r in rows.select(F.lower(F.col(word)).alias("w")).distinct().collect())
