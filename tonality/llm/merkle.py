"""A hash tree over all rows of a dataset, and a proof for each row that it is part of it.

Rows are leaves, ordered by id within their group. Every eight consecutive nodes become one, until a
group has a single digest, and the groups' digests become the root in the same way. A row's proof
lists, level by level, the digests before and after its own node, so anyone who has the root can
check a received row without the others.

Proofs are made for blocks of leaves at once (an octopus multiproof): a block works out which nodes
it can't derive from its own leaves, fetches those once, derives the shared nodes above its leaves,
and cuts the result into the single proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.common import number_rows, settle

ARITY = 8
# Leaves that one task proves together.
BLOCK = ARITY ** 4


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values: each with its length in bytes and a colon before it, null as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def fold_proof(digest: str | Column, proof: str | Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


@dataclass
class HashTree:
    """``leaves``: tree, size, trees, place, digest, row. ``nodes``: tree, level, place, digest.

    Tree 0 joins the groups' trees, which are numbered from 1.
    """

    leaves: DataFrame
    nodes: DataFrame

    def root(self) -> str | None:
        """The digest of the whole dataset; null for an empty one."""
        top = self.nodes.where("tree = 0").orderBy(F.desc("level")).first()
        return top and top.digest


def _grow(level: DataFrame) -> list[DataFrame]:
    """The levels of trees from their leaves (tree, size, place, digest) up to a single node each."""
    levels = [level.select("tree", "size", F.lit(0).alias("level"), "place", "digest")]
    while not (wide := levels[-1].where("size > 1")).isEmpty():
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        levels.append(settle(
            wide.groupBy("tree", "size", "level", F.expr(f"place div {ARITY}").alias("above"))
            .agg(F.sha2(F.array_join(run, ""), 256).alias("digest"))
            .select("tree", F.expr(f"(size + {ARITY - 1}) div {ARITY}").alias("size"),
                    (F.col("level") + 1).alias("level"), F.col("above").alias("place"), "digest")))
    return levels


def build_tree(rows: DataFrame, id_col: str, group_col: str, digest_col: str) -> HashTree:
    """The hash tree over ``rows``, one leaf per row; its other columns travel along in ``row``.

    Groups are ordered by value and leaves by id, both with null first. Rows with equal ids are
    ordered by their digest, so the root doesn't depend on how the table is stored.
    """
    leaves = number_rows(
        rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                    F.col(digest_col).alias("digest"), F.struct(*rows.columns).alias("row")),
        "group", "id", "digest")
    groups = settle(leaves.groupBy("group").agg(F.min("place").alias("first"),
                                                F.count("*").alias("size")))
    groups = number_rows(groups, "group").select(
        F.col("group").alias("name"), "first", "size", (F.col("place") + 1).alias("tree"),
        F.lit(groups.count()).cast("long").alias("trees"))
    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", "size", "trees", (F.col("place") - F.col("first")).alias("place"), "digest", "row")
    levels = _grow(leaves)
    tops = reduce(DataFrame.union, levels).where("size = 1").join(
        groups.select("tree", "trees"), "tree")
    levels += _grow(settle(tops.select(
        F.lit(0).cast("long").alias("tree"), F.col("trees").alias("size"),
        (F.col("tree") - 1).alias("place"), "digest")))
    return HashTree(leaves, reduce(DataFrame.union, levels).drop("size"))


def _missing(places: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per level of a tree, the nodes needed beside those that follow from leaves at ``places``."""
    places = np.unique(places)
    while size > 1:
        above = np.unique(places // ARITY)
        run = (above[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield np.setdiff1d(run[run < size], places, assume_unique=True)
        places, size = above, -(-size // ARITY)


def _request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each block of leaves has to fetch, each once."""
    for batch in batches:
        for block in batch.to_pylist():
            needed = [(tree, level, place)
                      for tree, places, size in ((block["tree"], block["places"], block["size"]),
                                                 (0, [block["tree"] - 1], block["trees"]))
                      for level, found in enumerate(_missing(np.array(places), size))
                      for place in found.tolist()]
            own = [(block["tree"], block["block"])] * len(needed)
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[k] for o in own], pa.int64()) for k in (0, 1)]
                + [pa.array([n[0] for n in needed], pa.int64()),
                   pa.array([n[1] for n in needed], pa.int32()),
                   pa.array([n[2] for n in needed], pa.int64())],
                ["for_tree", "block", "tree", "level", "place"])


def _climb(own: dict[int, str], size: int, fetched: dict[int, dict[int, str]]
           ) -> tuple[list[dict[int, tuple[str, str]]], str]:
    """The digests before and after each own or derived node, by level, and the tree's top digest."""
    steps = []
    while size > 1:
        known = own | fetched.get(len(steps), {})
        beside, above = {}, {}
        for parent, run in groupby(sorted(known), lambda place: place // ARITY):
            run = list(run)
            line = "".join([known[place] for place in run])
            above[parent] = sha256(line.encode()).hexdigest()
            beside |= {place: (line[:64 * k], line[64 * k + 64:]) for k, place in enumerate(run)
                       if place in own}
        steps.append(beside)
        own, size = above, -(-size // ARITY)
    return steps, own[0]


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single proofs of each block, from its own leaves and the fetched nodes."""
    for batch in batches:
        small = batch.select([c for c in batch.schema.names if c != "rows"]).to_pylist()
        for i, block in enumerate(small):
            fetched: dict[bool, dict[int, dict[int, str]]] = {True: {}, False: {}}
            for node in block["nodes"] or []:
                fetched[node["tree"] == 0].setdefault(node["level"], {})[node["place"]] = node["digest"]
            places, digests = block["places"], block["digests"]
            steps, top = _climb(dict(zip(places, digests, strict=True)), block["size"], fetched[False])
            shared, root = _climb({block["tree"] - 1: top}, block["trees"], fetched[True])
            tail = [level[(block["tree"] - 1) // ARITY ** k] for k, level in enumerate(shared)]
            path = [step for place in places
                    for step in [*[s[place // ARITY ** k] for k, s in enumerate(steps)], *tail]]
            length = len(steps) + len(tail)
            proof = pa.StructArray.from_arrays([pa.array([s[k] for s in path], pa.string())
                                                for k in (0, 1)], ["before", "after"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("rows")[i].values, pa.array([top] * len(places)),
                 pa.array([root] * len(places)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1, dtype=np.int32) * length),
                                          proof)],
                ["row", "group_root", "root", "proof"])


def prove_rows(tree: HashTree, leaves: DataFrame | None = None) -> DataFrame:
    """The tree's row columns with ``group_root``, ``root`` and ``proof``.

    ``leaves`` may be any part of ``tree.leaves``; all are proved by default. ``proof`` has one step
    per level with the digests ``before`` and ``after`` the row's own node (see ``fold_proof``).
    """
    leaves = tree.leaves if leaves is None else leaves
    blocks = settle(
        leaves.groupBy("tree", "size", "trees", F.expr(f"place div {BLOCK}").alias("block"))
        .agg(F.collect_list(F.struct("place", "digest", "row")).alias("leaf"))
        .select("tree", "size", "trees", "block", F.col("leaf.place").alias("places"),
                F.col("leaf.digest").alias("digests"), F.col("leaf.row").alias("rows")))
    requests = blocks.select("tree", "size", "trees", "block", "places").mapInArrow(
        _request, "for_tree long, block long, tree long, level int, place long")
    fetched = (
        tree.nodes.join(requests, ["tree", "level", "place"])
        .groupBy(F.col("for_tree").alias("tree"), "block")
        .agg(F.collect_list(F.struct(F.col("tree"), "level", "place", "digest")).alias("nodes")))
    row = leaves.schema["row"].dataType.simpleString()
    return blocks.join(fetched, ["tree", "block"], "left").mapInArrow(
        _expand, f"row {row}, group_root string, root string, "
                 "proof array<struct<before:string,after:string>>"
    ).select("row.*", "group_root", "root", "proof")
