"""Byte strings that repeat across documents, found with a Burrows-Wheeler transform.

Every string of ``length`` bytes has a landmark, the smallest hash among its 24-byte pieces, so
equal strings have equal landmarks. Only stretches of text around landmarks that several documents
have are gathered, grouped by the first document with the landmark, and equal stretches go once.

Each group is sorted into a Burrows-Wheeler transform. Its longest-common-prefix values are then
derived in increasing order: the ranks of all strings that start with a byte form an interval, and
extending an interval's string backwards by one byte gives intervals whose ends have the next
value. The search stops at ``length``; ranks that no end divides start with the same ``length``
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.bytetext import SpanHasher, chunks, ranges
from tonality.llm.common import BROADCAST_IDS, rows_with_ids, settle, store

LENGTH, PIECE = 50, 24
# Landmarks further apart than this many bytes in long documents go to different groups.
REACH = 4096
GROUP_BYTES = 1 << 20
# Bits of a landmark beyond log2(bytes of text); the few that agree by chance are compared too.
SPARE_BITS = 10


def _landmarks(data: np.ndarray, length: int) -> np.ndarray:
    """The landmark of the string of ``length`` bytes that starts at each position."""
    at = np.arange(len(data) - PIECE + 1)
    least, span, width = SpanHasher(data)(at, at + PIECE), 1, length - PIECE + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return np.minimum(least[:len(least) - (width - span)], least[width - span:])


def _runs(values: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values, and the end."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def transform(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions in the order of their next ``depth`` bytes or more (cyclic), and for each
    the byte before it: the Burrows-Wheeler transform up to that depth."""
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.roll(data, -k)
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        if known >= depth:
            return order, data[order - 1]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        key = rank << np.uint64(32) | np.roll(rank, -known)
        known *= 2


def divided(before: np.ndarray, length: int) -> np.ndarray:
    """For each rank, whether it shares fewer than ``length`` bytes with the rank above it."""
    size = len(before)
    to_rank = np.empty(size, np.int64)          # where the string one byte longer ranks
    to_rank[np.argsort(before, kind="stable")] = np.arange(size)
    end = np.zeros(size + 1, bool)
    count = np.bincount(before, minlength=256)
    right = np.cumsum(count)[count > 0]
    left = right - count[count > 0]
    end[0] = end[right] = True                  # value 0: different first bytes
    for _ in range(1, length):
        if not len(left):
            break
        rank, owner = ranges(left, right)
        longer = to_rank[rank]
        order = np.argsort(longer)
        longer, owner = longer[order], owner[order]
        new = np.flatnonzero((np.diff(longer) != 1) | (np.diff(owner) != 0)
                             | (before[rank[order]][1:] != before[rank[order]][:-1])) + 1
        left = longer[np.concatenate([[0], new])]
        right = longer[np.concatenate([new - 1, [len(longer) - 1]])] + 1
        fresh = ~end[right]
        left, right = left[fresh], right[fresh]
        end[right] = True
    return end[:size]


def first_owners(texts: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For every string of ``length`` bytes in each text, the smallest owner of an equal one."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    order, before = transform(data, length)
    at, text = ranges(starts, starts + sizes - length + 1)
    none = np.iinfo(np.int64).max
    owner = np.full(len(data), none)
    owner[at] = owners[text]
    groups = np.flatnonzero(divided(before, length))
    smallest = np.empty(len(data), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(owner[order], groups),
                                np.diff(np.append(groups, len(data))))
    return np.split(smallest[at], np.cumsum(sizes - length + 1)[:-1])


def repeated_spans(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Stretches of text that earlier documents have: id, ``start`` and ``end`` (UTF-8 bytes).

    A byte is in a stretch if a string of ``length`` bytes covers it that also starts in a document
    with a smaller id. Stretches may overlap. Ids must be integers. Shorter, empty and null texts
    have none.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), 1 << 18):
                marks, ids, reach = [], [], []
                for i, doc_id in enumerate(batch.column(0)[chunk.first:chunk.first + len(chunk)]
                                           .to_pylist()):
                    lo, hi = chunk.offsets[i:i + 2]
                    if hi - lo >= length:
                        found = _landmarks(chunk.data[lo:hi], length) >> dropped
                        runs = _runs(found)[:-1]
                        marks.append(found[runs])
                        ids.append(np.full(len(runs), doc_id))
                        reach.append(runs // REACH)
                if marks:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(marks).view(np.int64)),
                         pa.array(np.concatenate(ids)),
                         pa.array(np.concatenate(reach).astype(np.int32))], ["mark", "id", "reach"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches around shared landmarks of one group."""
        for batch in batches:
            columns = [batch.column(c) for c in ("id", "marks", "groups")]
            for chunk in chunks(batch.column("text"), 1 << 18):
                rows = []
                for i in range(len(chunk)):
                    doc_id, marks, groups = (c[chunk.first + i] for c in columns)
                    marks = marks.values.to_numpy(zero_copy_only=False)
                    groups = groups.values.to_numpy(zero_copy_only=False)
                    order = np.argsort(marks)
                    text = chunk.data[chunk.offsets[i]:chunk.offsets[i + 1]]
                    if len(text) < length:
                        continue
                    found = (_landmarks(text, length) >> dropped).view(np.int64)
                    runs = _runs(found)
                    place = np.searchsorted(marks[order], found[runs[:-1]])
                    place = order[np.minimum(place, len(order) - 1)]
                    shared = marks[place] == found[runs[:-1]]
                    group = np.where(shared, groups[place], 0)
                    joint = _runs(np.where(shared, group, np.int64(-1)))
                    for a, b in zip(joint[:-1], joint[1:], strict=True):
                        if shared[a]:
                            start = int(runs[a])
                            rows.append((int(group[a]), doc_id.as_py(), start,
                                         text[start:runs[b] + length - 1].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                            pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                        ["group", "id", "start", "stretch"])

    def compare(table: pa.Table) -> pa.Table:
        texts = table.column("stretch").to_pylist()
        rows = []
        for key, smallest in zip(table.column("key").to_pylist(), first_owners(
                texts, table.column("owner").to_numpy(), length), strict=True):
            runs = _runs(smallest)
            rows += [(key, int(a), int(b) + length - 1, int(smallest[a]))
                     for a, b in zip(runs[:-1], runs[1:], strict=True)]
        return pa.table([pa.array(c) for c in zip(*rows, strict=True)],
                        schema=pa.schema([("key", pa.int64()), ("from", pa.int64()),
                                          ("to", pa.int64()), ("owner", pa.int64())]))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(size.bit_length() + SPARE_BITS, 64)
    dropped = np.uint64(64 - bits)
    same = Window.partitionBy("mark")
    group = F.shiftrightunsigned(F.xxhash64("first", "reach"), int(dropped))
    shared = store(
        texts.mapInArrow(find, "mark long, id long, reach int")
        .select("mark", "id", F.min("id").over(same).alias("first"),
                F.max("id").over(same).alias("last"), F.min("reach").over(same).alias("reach"))
        .where("first < last")
        .groupBy("id").agg(F.collect_list("mark").alias("marks"),
                           F.collect_list(group).alias("groups")))
    stretches = store(rows_with_ids(texts, shared, "id").join(shared, "id").mapInArrow(
        cut, "group long, id long, start int, stretch binary"))
    distinct = stretches.groupBy("group", "stretch").agg(F.min("id").alias("owner"))
    total = stretches.agg(F.sum(F.octet_length("stretch"))).first()[0] or 0
    bucket = F.pmod("group", F.lit(total // GROUP_BYTES + 1)).alias("bucket")
    known = (distinct.select(bucket, F.xxhash64("group", "stretch").alias("key"), "stretch", "owner")
             .groupBy("bucket").applyInArrow(compare, "key long, `from` long, `to` long, owner long"))
    return (stretches.select("id", "start", F.xxhash64("group", "stretch").alias("key"))
            .join(known, "key").where("owner < id")
            .select(F.col("id").alias(id_col), (F.col("start") + F.col("from")).alias("start"),
                    (F.col("start") + F.col("to")).alias("end")))


def remove_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Cut ``spans`` out: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the rest).

    ``n_spans`` counts the gaps, with overlapping and touching spans as one. ``kept`` is binary, as
    a span may end within a character. Every input row gives one row; null texts are empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = batch.column(2), batch.column(3)
            for chunk in chunks(batch.column(1)):
                rows = []
                for i in range(len(chunk)):
                    text = chunk.text(i)
                    if not starts[chunk.first + i].is_valid:
                        rows.append((len(text), 0, 0, text))
                        continue
                    change = np.zeros(len(text) + 1, np.int64)
                    for edges, step in ((starts, 1), (ends, -1)):
                        np.add.at(change, edges[chunk.first + i].values.to_numpy(), step)
                    gone = np.cumsum(change[:-1]) > 0
                    rows.append((len(text), int(gone.sum()),
                                 int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                                 np.frombuffer(text, np.uint8)[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)),
                     *map(pa.array, zip(*rows, strict=True))],
                    [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    spans = settle(spans.groupBy(id_col).agg(F.collect_list("start").alias("_starts"),
                                             F.collect_list("end").alias("_ends")))
    edges = spans.agg(F.sum(F.size("_starts"))).first()[0] or 0
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text")).join(
        F.broadcast(spans) if edges <= BROADCAST_IDS else spans, id_col, "left")
    return rows.mapInArrow(cut, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_bytes long, "
                                "n_removed long, n_spans long, kept binary")
