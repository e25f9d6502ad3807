"""URL filtering with many wildcard rules at once.

All rules are packed into one bit-parallel automaton (Shift-And over several 64-bit words). Every
character of a URL advances every rule with a few word operations, for thousands of URLs at a
time, so the cost per URL does not depend on which rules match.

Wildcards: ``?`` is one character and ``*`` any run of characters, neither crossing a ``/``;
``**`` is any run of characters. A rule must match the whole URL, written as host and path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.bytetext import chunks

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


class GlobAutomaton:
    """Bit masks that advance all ``patterns`` together over UTF-8 bytes."""

    def __init__(self, patterns: Sequence[str]):
        parts = [re.findall(rb"\*\*|.", p.encode(), re.S) for p in patterns]
        bits = sum(1 + sum(x not in (b"*", b"**") for x in p) for p in parts)
        size = bits // 64 + 1
        self.accepts = np.zeros((256, size), np.uint64)   # characters that lead into a state
        self.stays = np.zeros((256, size), np.uint64)     # characters a state survives
        self.start = np.zeros(size, np.uint64)
        self.final = []
        not_slash = np.arange(256) != ord("/")
        at = -1
        for part in parts:
            at += 1
            self.start[at // 64] |= np.uint64(1 << at % 64)
            for x in part:
                if x in (b"*", b"**"):
                    where, table = slice(None) if x == b"**" else not_slash, self.stays
                else:
                    at += 1
                    where, table = not_slash if x == b"?" else x[0], self.accepts
                table[where, at // 64] |= np.uint64(1 << at % 64)
            self.final.append(at)

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text (row) and pattern (column), whether the pattern matches all of it."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = offsets[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        one, carry = np.uint64(1), np.uint64(63)
        running = len(order)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[running - 1] <= step:      # shorter texts keep their last state
                running -= 1
            char, old = data[begins[:running] + step], state[:running]
            moved = old << one
            moved[:, 1:] |= old[:, :-1] >> carry
            state[:running] = (moved & self.accepts[char]) | (old & self.stays[char])
        final = np.array(self.final)
        hits = np.empty((len(order), len(final)), bool)
        hits[order] = (state[:, final // 64] >> (final % 64).astype(np.uint64)) & one != 0
        return hits


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], block_globs: Sequence[str] = (),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on each row's URL: id, ``host``, ``path``, ``rule``, ``verdict``, ``glob``.

    The longest rule that fits decides. Where none fits, the URL is blocked if one of
    ``block_globs`` matches (``glob`` names the first) or if it has no host, and allowed
    otherwise. Null URLs and those without ``://`` have an empty host and path. Every input row
    gives one row; other columns are ignored.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    patterns = [g for r in ranked for g in r.globs()] + list(block_globs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(patterns)
        names = np.array([r.name for r in ranked] + [None], object)
        verdicts = np.array([r.verdict for r in ranked] + [None], object)
        globs = np.array([*block_globs, None], object)
        for batch in batches:
            rule, glob, has_host = [], [], []
            for chunk in chunks(batch.column(3)):
                hits = automaton.match(chunk.data, chunk.offsets)
                fits = hits[:, :2 * len(ranked)].reshape(len(chunk), len(ranked), 2).any(2)
                for found, out in ((fits, rule), (hits[:, 2 * len(ranked):], glob)):
                    found = np.column_stack([found, np.ones(len(chunk), bool)])
                    out.append(found.argmax(1))
                first = chunk.data[np.minimum(chunk.offsets[:-1], len(chunk.data) - 1)] \
                    if len(chunk.data) else np.zeros(len(chunk), np.uint8)
                has_host.append((np.diff(chunk.offsets) > 0) & (first != ord("/")))
            if not rule:
                continue
            rule, glob = np.concatenate(rule), np.concatenate(glob)
            own = np.where((glob < len(block_globs)) | ~np.concatenate(has_host), "block", "allow")
            verdict = np.where(rule < len(ranked), verdicts[rule], own)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(names[rule], pa.string()),
                 pa.array(verdict, pa.string()), pa.array(globs[glob], pa.string())],
                names=[id_col, "host", "path", "rule", "verdict", "glob"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    parsed = pages.select(
        F.col(id_col),
        F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, _URL, 2).alias("path"))
    parsed = parsed.withColumn("address", F.concat("host", "path"))
    kind = parsed.schema[0].dataType.simpleString()
    return parsed.mapInArrow(judge, f"`{id_col}` {kind}, host string, path string, rule string, "
                                    "verdict string, glob string")
