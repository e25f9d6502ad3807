"""Runs of words that repeat with a fixed period, such as a phrase pasted many times in a row.

Two words ``q`` apart belong to a run of period ``q`` if the text agrees with itself, shifted by
``q``, on both sides of them. So all runs follow from the lengths of common extensions:

* **Harmonic grid.** A run of at least four periods holds one of the points 0, 3q, 6q, ... together
  with the word ``q`` after it. Over all periods these are about n * ln(n) / 3 points.
* **Difference cover.** Among any two positions, moved on together by fewer than 16 words, both
  reach a position whose remainder is in the cover. Only suffixes at such positions are sorted. A
  common extension is a few compared words up to there, a minimum over the sorted suffixes' common
  blocks, and a few more words.

Documents are independent, so each task reads its own texts once and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.bytetext import NON_SPACE, Chunk, SpanHasher, Words, chunks, mix, words

BLOCK = 16
# Differences of these remainders give every remainder modulo BLOCK.
COVER = np.array([0, 1, 2, 5, 8])
# Steps until two remainders, moved on together, are both in the cover.
STEPS = np.array([[min(d for d in range(BLOCK) if {(a + d) % BLOCK, (b + d) % BLOCK} <= {*COVER})
                   for b in range(BLOCK)] for a in range(BLOCK)])
SHORTEST, PERIODS = 6, 4
GRID_POINTS = 1 << 20


class Extensions:
    """How far an array of hashes agrees from two of its positions on.

    The array must end with BLOCK values that occur nowhere else, so that no extension reaches its
    end.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal symbols from ``a`` and ``b`` on, up to ``most`` (at most BLOCK)."""
        length, left = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        for k in range(BLOCK):
            left = left[self.symbols[a[left] + k] == self.symbols[b[left] + k]]
            length[left] = k + 1
            left = left[most[left] > k + 1]
        return length

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ranks of the cover's suffixes, and minima of their neighbours' common blocks.

        Suffixes are numbered by position, so the one a block further on has a number larger by
        the size of the cover. Ranks of twice as many blocks follow from pairs of ranks.
        """
        blocks, width = self.symbols, 1
        while width < BLOCK:
            blocks = mix(blocks[:-width] * np.uint64(3) + blocks[width:])
            width *= 2
        starts = (np.arange(0, len(blocks), BLOCK)[:, None] + COVER).ravel()
        ranks = [np.unique(blocks[starts[starts < len(blocks)]], return_inverse=True)[1]]
        count = len(ranks[0])
        while ranks[-1].max() + 1 < count:
            later = np.zeros(count, np.int64)
            shift = len(COVER) << (len(ranks) - 1)
            later[:max(count - shift, 0)] = ranks[-1][shift:]
            ranks.append(np.unique(ranks[-1].astype(np.int64) * count + later,
                                   return_inverse=True)[1].astype(np.int32))
        order = np.argsort(ranks[-1])
        a, b = order[:-1], order[1:]
        common = np.zeros(count - 1, np.int32)
        for k in range(len(ranks) - 1, -1, -1):
            x, y = a + common * len(COVER), b + common * len(COVER)
            inside = np.flatnonzero(np.maximum(x, y) < count)
            common[inside[ranks[k][x[inside]] == ranks[k][y[inside]]]] += 1 << k
        minima, width = [common], 1
        while 2 * width < count:
            minima.append(np.minimum(minima[-1][:-width], minima[-1][width:]))
            width *= 2
        return ranks[-1], minima

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols from each ``a`` and ``b`` (never the same position) on."""
        steps = STEPS[a % BLOCK, b % BLOCK]
        length = self._compare(a, b, steps)
        far = np.flatnonzero(length == steps)
        far = far[self.symbols[a[far] + steps[far]] == self.symbols[b[far] + steps[far]]]
        if len(far):
            ranks, minima = self._sorted
            a, b = a[far] + steps[far], b[far] + steps[far]
            x, y = (ranks[p // BLOCK * len(COVER) + np.searchsorted(COVER, p % BLOCK)] for p in (a, b))
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp(high - low)[1] - 1
            common = np.zeros(len(far), np.int64)
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                common[at] = BLOCK * np.minimum(minima[k][low[at]], minima[k][high[at] - (1 << k)])
            length[far] += common + self._compare(a + common, b + common, np.full(len(far), BLOCK))
        return length


def _grid(first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points and periods such that every run holds a point and the word one period after it."""
    longest = sizes // PERIODS
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    step = (PERIODS - 1) * period
    points = -(-(sizes[text] - period) // step)
    ends = np.cumsum(points)
    lo = 0
    while lo < len(text):
        hi = max(int(np.searchsorted(ends, ends[lo] - points[lo] + GRID_POINTS, "right")), lo + 1)
        n = points[lo:hi]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(first[text[lo:hi]], n) + k * np.repeat(step[lo:hi], n), np.repeat(period[lo:hi], n)
        lo = hi


def find_runs(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in texts of hashed words, as rows (text, start, length, period) in that order.

    Text i holds the symbols ``first[i]`` to ``first[i + 1] - 1``. A run is a stretch of at least
    four periods and six words that can't be extended; its period is the smallest one.
    """
    texts = len(first) - 1
    # Each text is followed by a value of its own, and both ends by BLOCK of them.
    fences = mix(np.arange(texts + 2 * BLOCK, dtype=np.uint64) + np.uint64(1 << 63))
    line = np.concatenate([fences[texts:texts + BLOCK],
                           np.insert(symbols, first[1:], fences[:texts]), fences[texts + BLOCK:]])
    starts = first[:-1] + np.arange(texts) + BLOCK
    ahead, back = Extensions(line), Extensions(line[::-1].copy())
    found = [np.zeros((0, 3), np.int64)]
    for at, period in _grid(starts, np.diff(first)):
        same = np.flatnonzero(line[at] == line[at + period])
        at, period = at[same], period[same]
        begin = at - back(len(line) - at, len(line) - at - period)
        end = at + period + ahead(at, at + period)
        run = end - begin >= np.maximum(SHORTEST, PERIODS * period)
        found.append(np.stack([begin, end, period], 1)[run])
    # Multiples of a run's period find the same stretch.
    found = np.unique(np.concatenate(found), axis=0)
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))[:len(found)]]
    text = np.searchsorted(starts, found[:, 0], "right") - 1
    runs = np.stack([text, found[:, 0] - starts[text], found[:, 1] - found[:, 0], found[:, 2]], 1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(chunk: Chunk, found: Words, runs: np.ndarray) -> pa.Array:
    """The texts' words without repeats, joined by one space."""
    count = len(found.starts)
    change = np.zeros(count + 1, np.int64)
    start = found.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = np.searchsorted(found.first, kept, "right") - 1
    # The character right after a word is white space, unless the word ends its text.
    spaced = np.append(text[1:] == text[:-1], False)[:len(kept)]
    data = np.append(chunk.data, np.uint8(0))
    data[found.ends[kept[spaced]]] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, found.starts[kept], 1)
    np.add.at(edge, found.ends[kept] + spaced, -1)
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    offsets = np.append(0, np.cumsum(inside))[chunk.offsets]
    return pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[inside]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_words``, ``runs`` (start word, length and period, by start) and
    ``collapsed``.

    Words are runs of anything but ASCII white space, numbered from 0. ``collapsed`` is the text
    with only the first period of every run, its words joined by one space. Null texts and those
    without words have no runs and an empty ``collapsed``. Rows are judged alone, so repeated ids
    and rows each give their own result.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = words(chunk, chunk.data, NON_SPACE)
                runs = find_runs(SpanHasher(chunk.data)(found.starts, found.ends), found.first)
                at = np.searchsorted(runs[:, 0], np.arange(len(chunk) + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T],
                                                   ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array(np.diff(found.first)),
                     pa.ListArray.from_arrays(pa.array(at), spans),
                     _collapse(chunk, found, runs).cast(pa.string())],
                    ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    run = "struct<start:long,length:long,period:long>"
    return rows.mapInArrow(scan, f"id {kind}, n_words long, runs array<{run}>, collapsed string"
                           ).withColumnRenamed("id", id_col)
