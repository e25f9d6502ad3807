"""Exact duplicates by an exchange of compressed fingerprints.

Short fingerprints are enough to rule out nearly every unique text. Blocks of documents send their
sorted fingerprints, Golomb-coded, to the owners of fingerprint ranges. Owners answer each block
with a bitmap of the fingerprints that others sent too. Only the documents so marked (suspects,
a few of them by chance) have their texts shuffled, and those are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.common import rows_with_ids, settle

# Bits beyond log2(rows): one unique text in 2 ** SPARE_BITS is suspected by chance.
SPARE_BITS = 10
BLOCK_ROWS = 1 << 18
# Fingerprints per owner; their number grows with the table.
OWNER_ROWS = 1 << 21


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct non-negative integers as Golomb codes (power-of-two divisor) of their gaps.

    The quotients stand together in unary, followed by the remainders, so both read as arrays.
    """
    gaps = np.diff(values, prepend=0).astype(np.int64)
    low = max(int(np.log2(max(gaps.mean() * 0.69, 1))), 0) if len(gaps) else 0
    ones = np.cumsum((gaps >> low) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, bool)
    unary[ones] = True
    rest = (gaps[:, None] >> np.arange(low)) & 1
    head = np.array([len(gaps), low, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(bool)).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    count, low, length = np.frombuffer(code[:24], "<i8").tolist()
    middle = 24 + (length + 7) // 8
    unary = np.unpackbits(np.frombuffer(code[24:middle], np.uint8), count=length)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(code[middle:], np.uint8), count=count * low)
    rest = bits.reshape(count, low).astype(np.int64) @ (1 << np.arange(low, dtype=np.int64))
    return np.cumsum((quotients << low) + rest)


def _send(owner_shift: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block and owner: codes, and the ids and repeats behind each fingerprint."""
        def block(table: pa.Table) -> pa.RecordBatch:
            prints = table.column(1).to_numpy()
            order = np.argsort(prints, kind="stable")
            values, first, copies = np.unique(prints[order], return_index=True, return_counts=True)
            owners, at = np.unique(values >> owner_shift, return_index=True)
            at = np.append(at, len(values))
            rows = np.append(first, len(prints))
            ids = table.column(0).combine_chunks().take(pa.array(order))
            codes = [golomb_encode(values[a:b] - (o << owner_shift))
                     for o, a, b in zip(owners, at[:-1], at[1:], strict=True)]
            counts = [copies[a:b].astype("<i4").tobytes()
                      for a, b in zip(at[:-1], at[1:], strict=True)]
            name = f"{TaskContext.get().partitionId()}-{next(number)}"
            return pa.RecordBatch.from_arrays(
                [pa.array([name] * len(owners)), pa.array(owners), pa.array(codes, pa.binary()),
                 pa.array(counts, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(rows[at], pa.int32()), ids)],
                ["block", "owner", "codes", "copies", "ids"])

        number, held, size = iter(range(1 << 62)), [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield block(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield block(pa.Table.from_batches(held))
    return send


def _answer(blocks: pa.Table) -> pa.Table:
    """For the blocks of one owner, bitmaps of the fingerprints that more than one block sent."""
    sent = [golomb_decode(c.as_py()) for c in blocks.column("codes")]
    values, copies = np.unique(np.concatenate(sent), return_counts=True)
    several = values[copies > 1]
    maps = [np.packbits(np.isin(s, several, assume_unique=True)).tobytes() for s in sent]
    return pa.table([blocks.column("block"), blocks.column("owner"), pa.array(maps, pa.binary())],
                    ["block", "owner", "several"])


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids whose fingerprint the owner marked or which the block itself holds more than once."""
    for batch in batches:
        for i in range(batch.num_rows):
            copies = np.frombuffer(batch.column(0)[i].as_py(), "<i4")
            several = np.unpackbits(np.frombuffer(batch.column(1)[i].as_py(), np.uint8),
                                    count=len(copies)).astype(bool)
            ids = batch.column(2)[i].values
            yield pa.RecordBatch.from_arrays(
                [ids.filter(pa.array(np.repeat(several | (copies > 1), copies)))], ["id"])


def suspects(prints: DataFrame, id_col: str) -> DataFrame:
    """Ids of rows whose ``print`` (a 64-bit hash) probably occurs more than once.

    Never misses a repeated print. ``prints`` must be settled.
    """
    total = prints.count()
    bits = min(total.bit_length() + SPARE_BITS, 62)
    owner_shift = max(bits - (total // OWNER_ROWS).bit_length(), 0)
    short = prints.select(id_col, F.shiftrightunsigned("print", 64 - bits).alias("print"))
    kind = short.schema[0].dataType.simpleString()
    blocks = settle(short.mapInArrow(
        _send(owner_shift),
        f"block string, owner long, codes binary, copies binary, ids array<{kind}>"))
    marks = (blocks.select("block", "owner", "codes").groupBy("owner")
             .applyInArrow(_answer, "block string, owner long, several binary"))
    return (blocks.join(marks, ["block", "owner"]).select("copies", "several", "ids")
            .mapInArrow(_pick, f"id {kind}").withColumnRenamed("id", id_col))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     ignored: str = r"[\x20\x09-\x0D]+") -> DataFrame:
    """The group of equal texts that each row belongs to.

    Texts are equal if they are identical without the characters that ``ignored`` matches; null
    counts as empty, and all empty texts are equal. Columns: id, ``keep_id`` (of the group's
    longest original text, smallest id on ties), ``group_size``, ``kept`` and ``text_sha256`` (of
    the text without ignored characters). Every input row gives one row; ids must be unique.
    """
    original = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.regexp_replace(original, ignored, "")
    prints = settle(
        docs.select(F.col(id_col), plain.alias("_plain"))
        .select(id_col, F.xxhash64("_plain").alias("print"),
                F.unhex(F.sha2("_plain", 256)).alias("digest")))
    doubtful = settle(suspects(prints, id_col))
    # Equal texts meet by their bytes. Each task first folds its own copies into one row.
    groups = settle(
        rows_with_ids(docs.select(F.col(id_col), F.col(text_col)), doubtful, id_col)
        .select(id_col, plain.alias("_plain"), F.char_length(original).alias("_length"))
        .groupBy("_plain", "_length").agg(F.min(id_col).alias("_id"), F.count("*").alias("_n"))
        .groupBy("_plain").agg(F.max_by("_id", "_length").alias("keep_id"),
                               F.sum("_n").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("_plain", 256)).alias("digest"), "keep_id", "group_size"))
    keep = F.coalesce("keep_id", id_col)
    return prints.join(groups, "digest", "left").select(
        id_col, keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep == F.col(id_col)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
