"""Finds passages of benchmark items inside a corpus, exactly.

An item is cut into windows of consecutive words. Words are ordered from rare to frequent over the
whole corpus, and each window is joined through its rarest word alone (its prefix: a document that
holds the window must hold that word). A candidate place must leave room for the whole window
around that word in its document, and is then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.bytetext import ALPHANUMERIC, LOWER, Chunk, SpanHasher, Words, chunks, mix, words
from tonality.llm.common import store

WINDOW_WORDS = 10
# Items are sent to every task in blocks of about this much text, one block after another.
ITEM_BLOCK_BYTES = 32 << 20


def _hashed_words(chunk: Chunk) -> tuple[Words, np.ndarray]:
    lowered = LOWER[chunk.data]
    found = words(chunk, lowered, ALPHANUMERIC)
    return found, SpanHasher(lowered)(found.starts, found.ends)


class _Lookup:
    """Positions of known 64-bit hashes in long arrays; a small table rules most others out."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.keys & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a known hash stands, and its number among the keys."""
        at = np.flatnonzero(self._maybe[hashes & np.uint64((1 << 20) - 1)])
        if not len(at):
            return at, at
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


class ItemWindows:
    """The windows of all items, listed by their rarest word."""

    def __init__(self, ids: list[str], texts: list[str | None], size: int):
        self.ids, self.words, first = ids, [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for chunk in chunks(pa.array(texts, pa.string())):
            found, hashes = _hashed_words(chunk)
            first.append(found.first[1:] + first[-1][-1])
            self.words.append(hashes)
        self.words, first = np.concatenate(self.words), np.concatenate(first)
        count = np.diff(first)
        windows = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
        self.item = np.repeat(np.arange(len(ids)), windows)
        self.start = np.arange(len(self.item)) + np.repeat(first[:-1] - np.cumsum(windows)
                                                           + windows, windows)
        self.length = np.minimum(count, size)[self.item]
        # Equal windows, of one item or several, are looked up as one.
        name = np.zeros(len(self.item), np.uint64)
        for k in range(int(self.length.max(initial=0))):
            inside = np.flatnonzero(self.length > k)
            name[inside] = mix(name[inside] + self.words[self.start[inside] + k])
        _, kept, same = np.unique(name, return_index=True, return_inverse=True)
        self.owner = self.item[np.argsort(same, kind="stable")]
        self.owners = np.bincount(same, minlength=len(kept))
        self.first_owner = np.cumsum(self.owners) - self.owners
        self.start, self.length = self.start[kept], self.length[kept]

    def items_of(self, text: np.ndarray, window: np.ndarray) -> np.ndarray:
        """The distinct (text, item) pairs, as two rows, behind occurrences of windows."""
        text, window = np.unique(np.stack([text, window]), axis=1)
        many = self.owners[window]
        at = np.arange(many.sum()) + np.repeat(self.first_owner[window] - np.cumsum(many) + many, many)
        return np.unique(np.stack([np.repeat(text, many), self.owner[at]]), axis=1)

    def order(self, known: np.ndarray, counts: np.ndarray) -> None:
        """List each window by the word with the lowest corpus count."""
        frequency = counts[np.searchsorted(known, self.words)] if len(known) else counts
        best = np.full(len(self.start), np.iinfo(np.int64).max)
        offset = np.zeros(len(self.start), np.int64)
        for k in range(int(self.length.max(initial=0))):
            inside = np.flatnonzero(self.length > k)
            rarer = inside[frequency[self.start[inside] + k] < best[inside]]
            best[rarer], offset[rarer] = frequency[self.start[rarer] + k], k
        key = self.words[self.start + offset]
        by_key = np.argsort(key, kind="stable")
        self.start, self.length, self.owners, self.first_owner, self.offset = (
            a[by_key] for a in (self.start, self.length, self.owners, self.first_owner, offset))
        self.lookup = _Lookup(key)
        self.first = np.append(np.searchsorted(key[by_key], self.lookup.keys), len(key))

    def places(self, found: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a window in a chunk: its first word and the window's number."""
        at, key = self.lookup.find(hashes)
        many = self.first[key + 1] - self.first[key]
        window = np.arange(many.sum()) + np.repeat(self.first[key] - np.cumsum(many) + many, many)
        at = np.repeat(at, many)
        text = np.searchsorted(found.first, at, "right") - 1
        start = at - self.offset[window]
        fits = (start >= found.first[text]) & (start + self.length[window] <= found.first[text + 1])
        start, window = start[fits], window[fits]
        for k in range(int(self.length.max(initial=0))):
            inside = k < self.length[window]
            same = ~inside
            same[inside] = (hashes[start[inside] + k]
                            == self.words[self.start[window[inside]] + k])
            start, window = start[same], window[same]
        return start, window


@dataclass
class BenchmarkItems:
    """Items to look for, in blocks that fit into a task."""

    docs: DataFrame
    items: DataFrame
    size: int
    blocks: int

    def windows(self, block: int) -> ItemWindows:
        """One block's windows, their words ordered by frequency (one pass over the documents)."""
        own = self.items.where(F.pmod(F.xxhash64("id", "text"), F.lit(self.blocks)) == block).collect()
        windows = ItemWindows([r.id for r in own], [r.text for r in own], self.size)
        lookup = _Lookup(windows.words)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(lookup.keys), np.int64)
            for batch in batches:
                for chunk in chunks(batch.column(0)):
                    counts += np.bincount(lookup.find(_hashed_words(chunk)[1])[1],
                                          minlength=len(counts))
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "n"])

        counts = np.zeros(len(lookup.keys), np.int64)
        if len(counts):
            summed = self.docs.mapInArrow(count, "word long, n long").groupBy("word").sum("n")
            for word, n in summed.collect():         # at most one row per word of the block
                counts[word] = n
        windows.order(lookup.keys, counts)
        return windows


def load_items(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS,
               item_id: str = "item_id", text_col: str = "text") -> BenchmarkItems:
    """Prepare the search for items in ``docs``. Items without words have no windows."""
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return BenchmarkItems(docs.select(text_col), rows, size, total // ITEM_BLOCK_BYTES + 1)


def _hits(chunk: Chunk, windows: ItemWindows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each text, which words are covered, and the distinct (text, item) pairs."""
    found, hashes = _hashed_words(chunk)
    start, window = windows.places(found, hashes)
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + windows.length[window], -1)
    text = np.searchsorted(found.first, start, "right") - 1
    return found.first, np.cumsum(change[:-1]) > 0, windows.items_of(text, window)


def find_contamination(docs: DataFrame, items: BenchmarkItems, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit`` (words inside any window's occurrence), ``items``.

    ``items`` lists the ids of the items with an occurring window, sorted as strings with null
    first. Null and empty texts have no words. Every input row gives one row; other columns are
    ignored.
    """
    def add(windows: ItemWindows, last: bool):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(batch.column(1)):
                    first, covered, (text, item) = _hits(chunk, windows)
                    own = batch.slice(chunk.first, len(chunk))
                    names = [set(x or ()) for x in own.column(3).to_pylist()]
                    for t, i in zip(text.tolist(), item.tolist(), strict=True):
                        names[t].add(windows.ids[i])
                    for i, before in enumerate(own.column(2).to_pylist()):
                        if before:
                            covered[first[i]:first[i + 1]] |= np.frombuffer(before, bool)
                    hits = np.diff(np.append(0, np.cumsum(covered))[first])
                    marks = [None if last or not n else covered[a:b].tobytes()
                             for n, a, b in zip(hits, first[:-1], first[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0), pa.nulls(len(own), pa.string()) if last else own.column(1),
                         pa.array(marks, pa.binary()),
                         pa.array([sorted(x, key=lambda v: (v is not None, v)) for x in names],
                                  pa.list_(pa.string())), pa.array(np.diff(first)), pa.array(hits)],
                        ["id", "text", "hit", "items", "n_words", "n_hit"])
        return find

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.lit(None).cast("binary").alias("hit"),
                       F.lit(None).cast("array<string>").alias("items"))
    kind = rows.schema[0].dataType.simpleString()
    for block in range(items.blocks):
        last = block == items.blocks - 1
        rows = rows.select("id", "text", "hit", "items").mapInArrow(
            add(items.windows(block), last),
            f"id {kind}, text string, hit binary, items array<string>, n_words long, n_hit long")
        rows = rows if last else store(rows)
    return rows.select(F.col("id").alias(id_col), "n_words", "n_hit", "items")


def drop_contaminated(docs: DataFrame, items: BenchmarkItems, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no window of any item occurs, with all their columns."""
    position = docs.columns.index(text_col)

    def without(windows: ItemWindows):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = []
                for chunk in chunks(batch.column(position)):
                    first, covered, _ = _hits(chunk, windows)
                    clean.append(np.diff(np.append(0, np.cumsum(covered))[first]) == 0)
                yield batch.filter(pa.array(np.concatenate(clean))) if clean else batch
        return keep

    for block in range(items.blocks):
        docs = docs.mapInArrow(without(items.windows(block)), docs.schema)
        docs = docs if block == items.blocks - 1 else store(docs)
    return docs
