"""Which of many keys occur in several documents, without a shuffle of all of them.

Nearly all keys of a large corpus occur once, and a join would move them all just to find that out.
So blocks of documents send their sorted, shortened keys, Golomb-coded, to the owners of key ranges.
Owners answer with a bitmap of those that another block sent too, and only these are listed with
their documents. A key costs about five bytes of disk and three of traffic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.common import settle
from tonality.llm.exact_dedup import golomb_decode, golomb_encode

# Low bits of a key that are kept as they are.
TAG_BITS = 6
# Bits beyond log2(keys): one key in 2 ** SPARE_BITS is taken for another by chance.
SPARE_BITS = 16
BLOCK_KEYS, OWNER_KEYS = 1 << 17, 1 << 21


def repeated_keys(rows: DataFrame, keys_of: Callable[[pa.Array], Iterable[np.ndarray]],
                  total: int) -> DataFrame:
    """``(id, key)`` for the keys of ``rows`` (id, value) that occur in more than one row.

    ``keys_of`` turns a column of values into each one's keys: 64-bit hashes, distinct within a row
    and at least two of them, or none. Of a key, the low TAG_BITS and as many high bits are returned
    as ``total`` (about the number of keys) needs. None that repeats is missed; few others are
    listed.
    """
    bits = min(max(total, 1).bit_length() + SPARE_BITS, 62 - TAG_BITS)
    shift = bits + TAG_BITS - (total // OWNER_KEYS).bit_length()
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of documents: their ids, and all keys in order with the place of each one's id."""
        number = 0
        for batch in batches:
            lists = [*keys_of(batch.column(1))]
            ends = np.cumsum([0, *map(len, lists)])
            lo = 0
            while lo < batch.num_rows:
                hi = max(int(np.searchsorted(ends, ends[lo] + BLOCK_KEYS, "right")) - 1, lo + 1)
                full = lo + np.flatnonzero(np.diff(ends[lo:hi + 1]))
                own = np.concatenate([np.zeros(0, np.uint64), *lists[lo:hi]])
                short = ((own >> np.uint64(64 - bits) << np.uint64(TAG_BITS))
                         | own & np.uint64((1 << TAG_BITS) - 1)).astype(np.int64)
                place = np.repeat(np.arange(len(full)), ends[full + 1] - ends[full])
                order = np.argsort(short, kind="stable")
                if len(own):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f"{TaskContext.get().partitionId()}-{number}"]),
                         pa.ListArray.from_arrays(pa.array([0, len(full)], pa.int32()),
                                                  batch.column("id").take(pa.array(full))),
                         pa.array([golomb_encode(short[order])], pa.binary()),
                         pa.array([place[order].astype(np.uint16).tobytes()], pa.binary())],
                        ["block", "ids", "codes", "places"])
                number, lo = number + 1, hi

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes in zip(*(batch.column(c).to_pylist() for c in (0, 1)), strict=True):
                values = np.unique(golomb_decode(codes))
                owners, at = np.unique(values >> shift, return_index=True)
                cut = np.split(values, at[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(owners)), pa.array(owners),
                     pa.array([golomb_encode(v - (o << shift)) for o, v in
                               zip(owners.tolist(), cut, strict=True)], pa.binary())],
                    ["block", "owner", "codes"])

    def answer(blocks: pa.Table) -> pa.Table:
        sent = [golomb_decode(c.as_py()) for c in blocks.column("codes")]
        values, times = np.unique(np.concatenate(sent), return_counts=True)
        several = values[times > 1]
        maps = [np.packbits(np.isin(s, several, assume_unique=True)).tobytes() for s in sent]
        return blocks.select(["block", "owner"]).append_column("several", pa.array(maps, pa.binary()))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.select(["codes", "places", "marks"]).to_pylist()):
                keys, place = golomb_decode(block["codes"]), np.frombuffer(block["places"], np.uint16)
                values, times = np.unique(keys, return_counts=True)
                _, sizes = np.unique(values >> shift, return_counts=True)
                marks = sorted(block["marks"], key=lambda m: m["owner"])
                several = np.concatenate([
                    np.unpackbits(np.frombuffer(m["several"], np.uint8), count=n).astype(bool)
                    for m, n in zip(marks, sizes.tolist(), strict=True)])
                found = np.repeat(several | (times > 1), times)
                ids = batch.column("ids")[i].values
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(place[found])), pa.array(keys[found])], ["id", "key"])

    packed = settle(rows.mapInArrow(
        pack, f"block string, ids array<{kind}>, codes binary, places binary"))
    marks = (packed.select("block", "codes").mapInArrow(send, "block string, owner long, codes binary")
             .groupBy("owner").applyInArrow(answer, "block string, owner long, several binary")
             .groupBy("block").agg(F.collect_list(F.struct("owner", "several")).alias("marks")))
    return settle(packed.join(marks, "block").mapInArrow(pick, f"id {kind}, key long"))
