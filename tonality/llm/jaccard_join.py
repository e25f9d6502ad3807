"""Exact join of documents by the Jaccard similarity of their word n-grams.

Jaccard distance is a metric, so a pivot document splits others by nearness: two documents within
the allowed distance of each other differ by no more than that in their distance to any pivot.
Over a whole corpus, though, nearly all distances are 1 and say nothing. So the join has two parts:

* **Regions.** Each n-gram set is dealt by hash into more parts than a linked pair can differ in.
  Linked sets therefore share a part exactly, and so they meet in the region of that part's pivot,
  the smallest id that has it.
* **Recursive join.** Within a region, documents go to the nearest of several pivots (a Voronoi
  cell) and also to every cell that the triangle inequality can't rule out for a partner. Cells are
  split again until they are small, and are then compared exactly.

Only links that join up groups leave a region, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.bytetext import (
    LOWER,
    NON_SPACE,
    SpanHasher,
    chunks,
    mix,
    shingle_hashes,
    words,
)
from tonality.llm.common import rows_with_ids, settle
from tonality.llm.components import connected_components, local_components
from tonality.llm.repeated_keys import repeated_keys

# Parts beyond the needed number, so that a shared part is empty only in very sparse sets.
SPARE_PARTS = 2
SIZE_STEP = 1.6
# Documents that one task compares at once, and cells that are compared without another split.
REGION_ROWS, CELL_ROWS, PIVOTS = 1024, 96, 8


@dataclass(frozen=True)
class Similarity:
    """Sets of ``size``-word n-grams are linked from ``percent`` % Jaccard similarity."""

    size: int = 5
    percent: int = 80

    def linked(self, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * common >= self.percent * (a + b - common)

    @cached_property
    def _bounds(self) -> np.ndarray:
        """Size classes: class k holds sizes from bound k - 1 to bound k - 1."""
        bounds = [2]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, int(bounds[-1] * SIZE_STEP)))
        return np.array(bounds)

    def differ(self, k: int) -> int:
        """The most n-grams that linked sets of class k can differ in."""
        return 2 * (int(self._bounds[k]) - 1) * (100 - self.percent) // (100 + self.percent)

    def spared(self, k: int) -> int:
        """How many of its most common parts each set of class k may leave out of the join.

        There are as many more parts, so linked sets share one more than that. The rarest part
        that they share is then left out by neither.
        """
        return self.differ(k) // 4

    def parts(self, grams: np.ndarray) -> np.ndarray:
        """Keys of the parts of a set of hashes, with the size class in the low six bits.

        A pair meets in the size class of its larger set, so a set also takes part in the next
        class if a linked set could be there.
        """
        n, keys = len(grams), []
        largest = n * 100 // self.percent
        for k in range(*np.searchsorted(self._bounds, [n, largest], "right") + [0, 1]):
            differ = self.differ(k)
            if not differ:
                continue                               # only equal sets are linked
            count = differ + 1 + self.spared(k) + SPARE_PARTS
            part = (grams % np.uint64(count)).astype(np.int64)
            value = mix(grams ^ np.uint64(k))
            low, high = (np.bincount(part, (value >> s & np.uint64(0xFFFFFFFF)).astype(float), count)
                         .astype(np.uint64) for s in (np.uint64(0), np.uint64(32)))
            filled = np.bincount(part, minlength=count) > 0
            if count - filled.sum() <= SPARE_PARTS:    # else only empty parts may be shared
                low, high, number = low[filled], high[filled], np.flatnonzero(filled)
            else:
                number = np.arange(count)
            key = mix(low + (high << np.uint64(32)) + mix(number.astype(np.uint64)))
            keys.append(key & ~np.uint64(63) | np.uint64(k))
        return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _gram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for chunk in chunks(column):
        data = LOWER[chunk.data]
        found = words(chunk, data, NON_SPACE)
        hashes = SpanHasher(data)(found.starts, found.ends)
        for lo, hi in zip(found.first[:-1], found.first[1:], strict=True):
            yield np.unique(shingle_hashes(hashes[lo:hi], min(size, max(hi - lo, 1))))


class _Region:
    """The sets of one region, with n-grams numbered from 0; finds links between them."""

    def __init__(self, sets: list[np.ndarray], similarity: Similarity):
        self.similarity = similarity
        self.sizes = np.array([len(s) for s in sets])
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.grams = np.unique(np.concatenate(sets), return_inverse=True)
        self.slack = 2 * (1 - similarity.percent / 100) + 1e-9
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def _of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of some documents, and the place in ``rows`` of each one's document."""
        sizes = self.sizes[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.first[rows] - np.cumsum(sizes) + sizes, sizes)
        return self.grams[at], np.repeat(np.arange(len(rows)), sizes)

    def _common(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Sizes of the intersections of ``rows`` with ``others``, as a matrix."""
        grams, owner = self._of(rows)
        other_grams, other = self._of(others)
        shared, other_gram = np.unique(other_grams, return_inverse=True)
        place = np.minimum(np.searchsorted(shared, grams), len(shared) - 1)
        known = shared[place] == grams
        owner, place = owner[known], place[known]
        common = np.zeros((len(rows), len(others)), np.float32)
        by_place, by_gram = np.argsort(place, kind="stable"), np.argsort(other_gram, kind="stable")
        for lo in range(0, len(shared), 4096):
            span = slice(*np.searchsorted(place[by_place], [lo, lo + 4096]))
            a = np.zeros((len(rows), 4096), np.float32)
            a[owner[by_place[span]], place[by_place[span]] - lo] = 1
            span = slice(*np.searchsorted(other_gram[by_gram], [lo, lo + 4096]))
            b = np.zeros((len(others), 4096), np.float32)
            b[other[by_gram[span]], other_gram[by_gram[span]] - lo] = 1
            common += a @ b.T
        return common.astype(np.int64)

    def join(self, rows: np.ndarray) -> None:
        """Collect the links among ``rows``, splitting them around pivots while that helps."""
        if len(rows) > CELL_ROWS:
            pivots = rows[np.linspace(0, len(rows) - 1, PIVOTS).astype(int)]
            common = self._common(rows, pivots)
            near = 1 - common / (self.sizes[rows][:, None] + self.sizes[pivots] - common)
            inside = near <= near.min(1, keepdims=True) + self.slack
            if inside.sum(0).max() <= 0.7 * len(rows):
                for cell in inside.T:
                    self.join(rows[cell])
                return
        common = self._common(rows, rows)
        a, b = np.nonzero(np.triu(self.similarity.linked(
            common, self.sizes[rows][:, None], self.sizes[rows]), 1))
        self.links.append((rows[a], rows[b]))


def _join_region(similarity: Similarity):
    def join(table: pa.Table) -> pa.Table:
        """For one region: each document that has links, with the smallest id of its group."""
        rows, count = table.sort_by("id"), table.num_rows
        region = _Region([np.frombuffer(g.as_py(), np.uint64) for g in rows.column("grams")],
                         similarity)
        region.join(np.arange(count))
        a, b = (np.concatenate(x) for x in zip(*region.links, strict=True))
        label = local_components(count, a, b)
        linked = np.flatnonzero(label != np.arange(count))
        ids = rows.column("id").combine_chunks()
        return pa.table([ids.take(pa.array(linked)), ids.take(pa.array(label[linked]))], ["a", "b"])
    return join


def _split_large(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Cut regions of over REGION_ROWS documents into tasks such that linked pairs still meet.

    Distance to the region's first member cuts it into rings as wide as the allowed distance, so
    linked documents are in the same or in neighbouring rings. Rings that are still too large are
    compared block by block. The pivot itself need not be a member: it may have left out the part.
    """
    width = 1 - similarity.percent / 100 + 1e-9

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ring = []
            for own, first in zip(batch.column("grams"), batch.column("first_grams"), strict=True):
                own, first = (np.frombuffer(x.as_py(), np.uint64) for x in (own, first))
                common = len(np.intersect1d(own, first, assume_unique=True))
                ring.append(int((1 - common / (len(own) + len(first) - common)) / width))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("pivot", "id", "grams")), pa.array(ring, pa.int32())],
                ["pivot", "id", "grams", "ring"])

    # One row per region, so at most one per REGION_ROWS members.
    first = (members.join(F.broadcast(members.groupBy("pivot").agg(F.min("id").alias("id"))),
                          ["pivot", "id"])
             .select("pivot", F.col("grams").alias("first_grams")))
    kind = members.schema["id"].dataType.simpleString()
    ringed = members.join(first, "pivot").mapInArrow(
        rings, f"pivot {kind}, id {kind}, grams binary, ring int")
    ringed = settle(ringed.withColumn("ring", F.explode(F.array("ring", F.col("ring") + 1))))
    sizes = ringed.groupBy("pivot", "ring").count().select(
        "pivot", "ring", F.ceil(F.col("count") * 2 / REGION_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (ringed.join(sizes, ["pivot", "ring"]).withColumn("own", block)
            .withColumn("other", other)
            .select("pivot", "ring", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "id", "grams"))


def similar_groups(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles`` (size of its n-gram set) and ``component_id``.

    The component is the smallest id that a chain of links reaches. Words are runs of anything but
    ASCII white space, with A-Z lower-cased. A text with fewer words than an n-gram is one n-gram.
    Null texts and those without words have an empty set and no links. Ids must be unique.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for grams in _gram_sets(batch.column(1), similarity.size):
                sizes.append(len(grams))
                names.append(int((mix(grams ^ np.uint64(1 << 63)).sum(dtype=np.uint64)
                                  ).astype(np.int64)) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())],
                ["id", "n", "name"])

    def part_keys(column: pa.Array) -> Iterator[np.ndarray]:
        return (np.unique(similarity.parts(grams)) for grams in _gram_sets(column, similarity.size))

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [g.tobytes() for g in _gram_sets(batch.column(1), similarity.size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())],
                                             ["id", "grams"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    profiles = settle(texts.mapInArrow(profile, f"id {kind}, n long, name long"))
    # Equal sets go through the join as one document.
    first = settle(profiles.where("n > 0").groupBy("name", "n").agg(F.min("id").alias("id")))
    cells = repeated_keys(rows_with_ids(texts, first, "id"), part_keys,
                          first.agg(F.sum("n")).first()[0] or 0).withColumnRenamed("key", "part")
    pivots = cells.groupBy("part").agg(F.min("id").alias("pivot"), F.max("id").alias("last"),
                                        F.count("*").alias("sets"))
    size_class = F.col("part").bitwiseAND(63)
    spared = F.array(*[F.lit(similarity.spared(k)) for k in range(len(similarity._bounds))])
    common_first = Window.partitionBy("id", size_class).orderBy(F.desc("sets"), "part")
    members = settle(cells.join(pivots.where("pivot < last"), "part")
                     .withColumn("place", F.row_number().over(common_first))
                     .where(F.col("place") > F.get(spared, size_class.cast("int")))
                     .select("pivot", "id").distinct())
    sets = rows_with_ids(texts, members, "id").mapInArrow(gram_sets, f"id {kind}, grams binary")
    sizes = members.groupBy("pivot").count()
    regions = settle(members.join(sizes, "pivot").join(sets, "id"))
    edge = f"a {kind}, b {kind}"
    links = (regions.where(F.col("count") <= REGION_ROWS).select("pivot", "id", "grams")
             .groupBy("pivot").applyInArrow(_join_region(similarity), edge))
    large = regions.where(F.col("count") > REGION_ROWS).select("pivot", "id", "grams")
    if not large.isEmpty():
        links = links.union(_split_large(large, similarity).groupBy("pivot", "ring", "low", "high")
                            .applyInArrow(_join_region(similarity), edge))
    groups = connected_components(links)
    return (profiles.select("id", "n", "name")
            .join(first.withColumnRenamed("id", "node"), ["name", "n"], "left")
            .join(groups, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node", "id").alias("component_id")))


def drop_similar(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that are linked to a smaller id, directly or not."""
    groups = similar_groups(docs, similarity, id_col, text_col)
    repeats = settle(groups.where(F.col("component_id") < F.col(id_col)).select(id_col))
    return rows_with_ids(docs, repeats, id_col, keep=False).select(*docs.columns)
