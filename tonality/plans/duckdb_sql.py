"""DuckDB expressions shared by the reference SQL statements of the jobs.

Each job that can be stated in SQL carries a ``*_SQL`` constant beside its code: a DuckDB query over
the tables registered as views under their own names. The tests run both and compare results, so
these fragments restate the Column expressions of ``tonality.functions`` independently, in DuckDB's
dialect (RE2 regular expressions, 1-based lists, ``lambda x:`` syntax).
"""

from __future__ import annotations

from tonality.functions.labels import NA_MARKERS

# The six ASCII white-space characters: space, tab, LF, VT, FF, CR.
WS = r"[ \t\n\x0B\f\r]"

# A decimal number with optional sign, fraction and exponent.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# The NA markers as a SQL list literal.
NA_LIST = "(" + ", ".join("'" + m.replace("'", "''") + "'" for m in NA_MARKERS) + ")"


def parsed(c: str) -> str:
    """The trimmed label as a finite double, else NULL."""
    num = f"TRY_CAST(regexp_extract({c}, '^{WS}*({_NUMBER}){WS}*$', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({num}) THEN {num} END)"


def polarity(c: str) -> str:
    """Parsed label truncated toward zero as an INTEGER."""
    return f"TRY_CAST(trunc({parsed(c)}) AS INTEGER)"


def label_rescale(c: str) -> str:
    return f"CAST(({polarity(c)} + 1) / 2.0 AS DOUBLE)"


def label_floor(c: str) -> str:
    return f"TRY_CAST(floor(({parsed(c)} + 1) / 2.0) AS INTEGER)"


def is_blank(t: str) -> str:
    return f"regexp_full_match({t}, '{WS}*')"


def is_na(t: str) -> str:
    return f"({t} IN {NA_LIST})"


def usable_text(t: str) -> str:
    """Neither null, blank nor an NA marker."""
    return f"({t} IS NOT NULL AND NOT {is_blank(t)} AND NOT {is_na(t)})"


def has_text(t: str) -> str:
    """Neither null nor an NA marker."""
    return f"({t} IS NOT NULL AND NOT {is_na(t)})"


def lower_full(t: str) -> str:
    """Full Unicode lower-casing: DuckDB maps 'İ' to plain 'i', full mapping gives 'i' + U+0307."""
    return f"lower(replace({t}, 'İ', 'i' || chr(775)))"


def word_tokens(t: str) -> str:
    return rf"regexp_extract_all({lower_full(t)}, '[\p{{L}}\p{{N}}_]{{2,}}')"


def whitespace_tokens(t: str) -> str:
    low = lower_full(t)
    return (f"(CASE WHEN regexp_full_match({low}, '{WS}+') THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array(regexp_replace({low}, '{WS}+$', ''), '{WS}') END)")


def with_bigrams(tokens: str) -> str:
    return (f"list_concat({tokens}, list_transform(range(1, len({tokens})), "
            f"lambda i: {tokens}[i] || ' ' || {tokens}[i + 1]))")


def stop_list_cte(keep_negations: bool = False) -> str:
    """A one-row CTE ``sw(words)`` with the lower-cased stop words."""
    cond = "WHERE NOT is_negation" if keep_negations else ""
    return f"sw AS (SELECT coalesce(list(lower(word)), []::VARCHAR[]) AS words FROM stop_words {cond})"
