"""Near copies by fast similarity sketching, banding and exact comparison.

**Sketch.** A set fills the coordinates of its sketch in rounds. In each of the first rounds every
element is hashed into one coordinate, and coordinates that are still empty keep the smallest hash
placed there. Later rounds put all elements into one coordinate after another, so none stays
empty, however small the set. Each coordinate of two sets agrees with a probability equal to their
Jaccard similarity, and the share that agrees is at least as concentrated as with independent
MinHash values, at a cost of about n + t * ln(t) hashes for n elements and t coordinates.

**Banding.** Documents that agree in all coordinates of a band are candidates. At the given
similarity a pair shares none of the bands with a probability of about 5e-8.

**Exact comparison.** Only comparisons that can still join groups are made. First, each document is
held against its smallest candidate, which joins up most families in linear work. Then, where the
candidates around one document still belong to several groups, all but those of the largest group
are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.bytetext import LOWER, NON_SPACE, SpanHasher, chunks, mix, shingle_hashes, words
from tonality.llm.common import rows_with_ids, settle, store
from tonality.llm.components import connected_components, local_components

BANDS, BAND_ROWS = 32, 4
WIDTH = BANDS * BAND_ROWS
EMPTY = np.uint64((1 << 64) - 1)
# What a task compares at once: n-grams, where each document counts as DOCUMENT_GRAMS more.
BLOCK_GRAMS, DOCUMENT_GRAMS = 1 << 20, 1000
SLICE = 4096


@dataclass
class GramSets:
    """Distinct n-gram hashes of several texts; text i has ``first[i]`` to ``first[i + 1] - 1``."""

    grams: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def binary(self) -> pa.Array:
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.first) - 1,
            [None, pa.py_buffer(self.first.astype(np.int64) * 8), pa.py_buffer(self.grams)]
        ).cast(pa.binary())

    @classmethod
    def read(cls, column: pa.Array) -> GramSets:
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        return cls(np.frombuffer(data.tobytes(), np.uint64), (offsets - offsets[0]) // 8)


def gram_sets(column: pa.Array, size: int) -> Iterator[GramSets]:
    """The sets of ``size``-word n-grams of a text column; a shorter text is one n-gram."""
    for chunk in chunks(column):
        data = LOWER[chunk.data]
        found = words(chunk, data, NON_SPACE)
        hashes, count = SpanHasher(data)(found.starts, found.ends), np.diff(found.first)
        grams = shingle_hashes(hashes, size)
        text = np.repeat(np.arange(len(chunk)), count)[:len(grams)]
        whole = np.arange(len(grams)) + size <= found.first[text + 1]
        short = np.flatnonzero((count > 0) & (count < size))
        grams = np.concatenate([grams[whole], *[
            shingle_hashes(hashes[found.first[i]:found.first[i + 1]], count[i]) for i in short]])
        text = np.concatenate([text[whole], short])
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[:len(grams)]
        yield GramSets(grams[new], np.searchsorted(text[new], np.arange(len(chunk) + 1)))


def sketch(sets: GramSets, width: int = WIDTH) -> np.ndarray:
    """One row of ``width`` coordinates per set; those of an empty set stay EMPTY."""
    count = len(sets.first) - 1
    filled = np.full(count * width, EMPTY)
    grams, owner = sets.grams, sets.owners()
    for turn in range(2 * width):
        if not len(grams):
            break
        value = mix(grams + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = value % np.uint64(width) if turn < width else turn - width
        place = owner * width + np.asarray(place, np.int64)
        free = filled[place] == EMPTY
        np.minimum.at(filled, place[free], value[free] - (value[free] == EMPTY))
        still = np.unique(owner)
        still = still[(filled.reshape(count, width)[still] == EMPTY).any(1)]
        left = np.zeros(count, bool)
        left[still] = True
        grams, owner = grams[left[owner]], owner[left[owner]]
    return filled.reshape(count, width)


def _bands(sketches: np.ndarray) -> np.ndarray:
    """One key per band: a hash of its number and coordinates."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sketches), BANDS))
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(3) + sketches[:, row::BAND_ROWS])
    return keys.astype(np.int64)


def _linked(percent: int, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _common(a: GramSets, b: GramSets) -> np.ndarray:
    """Sizes of the intersections of the sets of ``a`` with those of ``b``, as a matrix."""
    shared = np.intersect1d(a.grams, b.grams)
    common = np.zeros((len(a.first) - 1, len(b.first) - 1), np.float32)
    sides = []
    for sets in (a, b):
        place = np.minimum(np.searchsorted(shared, sets.grams), max(len(shared) - 1, 0))
        known = np.flatnonzero(shared[place] == sets.grams) if len(shared) else place[:0]
        known = known[np.argsort(place[known], kind="stable")]
        sides.append((place[known], sets.owners()[known]))
    for lo in range(0, len(shared), SLICE):
        ones = []
        for (place, owner), n in zip(sides, common.shape, strict=True):
            span = slice(*np.searchsorted(place, [lo, lo + SLICE]))
            ones.append(np.zeros((n, SLICE), np.float32))
            ones[-1][owner[span], place[span] - lo] = 1
        common += ones[0] @ ones[1].T
    return common.astype(np.int64)


def _compare_blocks(percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        """Links between a block's first and second documents, enough of them to join the groups."""
        side = rows.column("first").to_numpy()
        sets = [GramSets.read(rows.filter(pa.array(s)).column("grams").combine_chunks())
                for s in (side, ~side)]
        a, b = (np.diff(s.first) for s in sets)
        if len(a) and len(b):
            a, b = np.nonzero(_linked(percent, _common(*sets), a[:, None], b))
        rank = rows.column("id").combine_chunks().dictionary_encode()
        place = rank.indices.to_numpy()
        a, b = place[np.flatnonzero(side)[a]], place[np.flatnonzero(~side)[b]]
        label = local_components(len(rank.dictionary), a, b)
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pa.table([rank.dictionary.take(pa.array(joined)),
                         rank.dictionary.take(pa.array(label[joined]))], ["a", "b"])
    return compare


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles`` (size of its n-gram set) and ``component_id``.

    Documents are linked from ``percent`` % Jaccard similarity of their sets of ``size``-word
    n-grams; the component is the smallest id that a chain of links reaches. Words are runs of
    anything but ASCII white space, with A-Z lower-cased. A text with fewer words than an n-gram is
    one n-gram. Null texts and those without words have an empty set and no links. Ids must be
    unique.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in gram_sets(batch.column(1), size):
                count = len(sets.first) - 1
                sums = np.append(np.uint64(0), np.cumsum(mix(sets.grams ^ np.uint64(1 << 63))))
                keys = _bands(sketch(sets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, count), pa.array(np.diff(sets.first).astype(np.int64)),
                     pa.array((sums[sets.first[1:]] - sums[sets.first[:-1]]).astype(np.int64)),
                     pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * BANDS,
                                              keys.ravel())], ["id", "n", "name", "bands"])
                at += count

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in gram_sets(batch.column(1), size):
                grams = sets.binary()
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(grams)), grams],
                                                 ["id", "grams"])
                at += len(grams)

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (GramSets.read(batch.column(c)) for c in (2, 3))
            common = np.array([
                len(np.intersect1d(a.grams[p:q], b.grams[r:s], assume_unique=True))
                for p, q, r, s in zip(a.first[:-1], a.first[1:], b.first[:-1], b.first[1:], strict=True)])
            linked = _linked(percent, common, np.diff(a.first), np.diff(b.first))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    profiles = settle(texts.mapInArrow(profile, f"id {kind}, n long, name long, bands array<long>"))
    # Equal sets are compared as one document.
    first = settle(profiles.where("n > 0").groupBy("name", "n").agg(F.min("id").alias("id")))
    cells = rows_with_ids(profiles, first, "id").select("id", "n", F.explode("bands").alias("band"))
    shared = cells.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
    members = settle(cells.join(shared.where("pivot < last"), "band")
                     .select("pivot", "id", "n").distinct())
    sets = store(rows_with_ids(texts, members, "id").mapInArrow(read_sets, f"id {kind}, grams binary"))

    edge = f"a {kind}, b {kind}"
    nearest = members.where("id > pivot").groupBy("id").agg(F.min("pivot").alias("pivot"))
    pairs = (nearest.join(sets, "id")
             .join(sets.select(F.col("id").alias("pivot"), F.col("grams").alias("others")), "pivot")
             .select(F.col("id").alias("a"), F.col("pivot").alias("b"), "grams", "others"))
    links = settle(pairs.mapInArrow(compare_pairs, edge))
    groups = connected_components(links)

    placed = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "pivot", "id", "n", F.coalesce("component", "id").alias("component"))
    weight = F.sum(F.col("n") + DOCUMENT_GRAMS)
    regions = (placed.groupBy("pivot", "component").agg(weight.alias("w"))
               .groupBy("pivot").agg(F.max_by("component", "w").alias("largest"), F.sum("w").alias("all"),
                                     F.max("w").alias("most"), F.count("*").alias("groups"))
               .where("groups > 1")
               .select("pivot", "largest", *[
                   F.ceil(w / F.lit(BLOCK_GRAMS / 2)).cast("int").alias(name)
                   for name, w in (("firsts", F.col("all") - F.col("most")), ("seconds", F.col("all")))]))
    open_ = placed.join(regions, "pivot")
    first_side = open_.where("component <> largest").select(
        "pivot", "id", F.lit(True).alias("first"),
        F.pmod(F.xxhash64("id"), "firsts").cast("int").alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("seconds") - 1)).alias("column"))
    second_side = open_.select(
        "pivot", "id", F.lit(False).alias("first"),
        F.explode(F.sequence(F.lit(0), F.col("firsts") - 1)).alias("row"),
        F.pmod(F.xxhash64("id"), "seconds").cast("int").alias("column"))
    more = (first_side.union(second_side).join(sets, "id").groupBy("pivot", "row", "column")
            .applyInArrow(_compare_blocks(percent), edge))
    groups = connected_components(links.union(settle(more)))
    return (profiles.select("id", "n", "name")
            .join(first.withColumnRenamed("id", "node"), ["name", "n"], "left")
            .join(groups, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node", "id").alias("component_id")))
