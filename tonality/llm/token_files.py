"""Token ids in seekable zstandard files, one frame for each document.

A file is a sequence of independent zstandard frames, so any zstandard tool can decompress it.
Each frame holds one document's ids as little-endian unsigned 32-bit integers. Two skippable
frames follow: the document ids (little-endian signed 64-bit), and the seek table of the public
zstandard seekable format with the sizes and checksum (low half of XXH64) of every frame. A reader
takes the tables from the end of the file and fetches only the documents that it wants.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonality.llm.bytetext import chunks
from tonality.llm.common import settle

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# Stands for a document without an id, which comes first in order.
NO_ID = -1 << 63
# Words whose ids a worker remembers; beyond it, the half learned last is forgotten.
REMEMBERED_WORDS = 600_000
# Text that is encoded at once: the more, the more often its words repeat.
ENCODED_BYTES = 1 << 23

_encoders: dict[tuple[str, bool], TextEncoder] = {}


class TextEncoder:
    """Encodes texts with a tokenizer file, as bytes of unsigned 32-bit ids.

    ``by_word`` is for tokenizers that ignore case and white space and separate punctuation from
    words: there the ids of a text are those of its words in order, so each is encoded once.
    """

    def __init__(self, path: str, by_word: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs one task per core
        self._tokenizer, self._by_word = Tokenizer.from_file(path), by_word
        self._known: dict[str, bytes] = {}
        self._special = [token.content.lower() for token in
                         self._tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode many words of letters as one text, with bars between them to cut it at."""
        out, (bar,) = [], np.frombuffer(self._encode(["|"])[0], "<u4")
        for lo in range(0, len(words), 1000):
            some = words[lo:lo + 1000]
            data = self._encode([" | ".join(some)])[0]
            bars = (4 * np.flatnonzero(np.frombuffer(data, "<u4") == bar)).tolist()
            out += [data[a:b] for a, b in zip([0, *(b + 4 for b in bars)], [*bars, len(data)],
                                              strict=True)]
        return out

    def _learn(self, words: list[str]) -> None:
        """Encode new words; a final stop or comma after a letter or digit is encoded apart."""
        ended = [w for w in words if w[-1] in ".," and w[-2:-1].isalnum() and w[-2:-1].isascii()]
        plain = {*words, *(w[:-1] for w in ended), *".,"}.difference(ended, self._known)
        letters = [w for w in plain if w.isalpha()]
        others = [w for w in plain if not w.isalpha()]
        self._known.update(zip(letters, self._encode_words(letters), strict=True))
        self._known.update(zip(others, self._encode(others), strict=True))
        self._known.update((w, self._known[w[:-1]] + self._known[w[-1]]) for w in ended)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of an array that starts at its buffers' start and has no nulls."""
        if not self._by_word:
            return self._encode(texts.to_pylist())
        lower = pc.ascii_lower(texts)
        out = self._encode_by_word(lower)
        # Special tokens are case-sensitive, so texts that hold one in any case are encoded whole.
        for token in self._special:
            for i in np.flatnonzero(pc.match_substring(lower, token)).tolist():
                (out[i],) = self._encode([texts[i].as_py()])
        return out

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) > REMEMBERED_WORDS:      # frequent words were learned first
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        self._learn([w for w in distinct if w and w not in self._known])
        self._known[""] = b""                    # white space at either end of a text
        ids = pa.array(map(self._known.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        if not len(ids):
            return [b""] * len(texts)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        data = memoryview(data) if data else b""
        return [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def encoder(path: str, by_word: bool) -> TextEncoder:
    """The encoder of this process for a tokenizer file, kept between tasks."""
    if (path, by_word) not in _encoders:
        _encoders[path, by_word] = TextEncoder(path, by_word)
    return _encoders[path, by_word]


def _open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1)
                                    if uri.startswith("file:/") and uri[6:7] != "/" else uri)


class TokenFileWriter:
    """Writes one file; ``add`` takes documents in order and ``close`` appends the tables."""

    def __init__(self, stream, level: int = 3):
        self._stream, self._entries, self._ids = stream, [], []
        self._compressor = zstandard.ZstdCompressor(level=level)
        self.tokens = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self._compressor.compress(ids)
        self._stream.write(frame)
        self._entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._ids.append(doc_id)
        self.tokens += len(ids) // 4

    def close(self) -> int:
        """Finish the file and return its number of documents."""
        ids = np.array(self._ids, "<i8").tobytes()
        table = np.array(self._entries, ENTRY).tobytes()
        word = lambda *values: np.array(values, "<u4").tobytes()
        self._stream.write(word(IDS_MAGIC, len(ids)) + ids)
        self._stream.write(word(TABLE_MAGIC, len(table) + 9) + table + word(len(self._ids))
                           + b"\x80" + word(FOOTER_MAGIC))
        return len(self._ids)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, stream):
        self._stream, end = stream, stream.size()
        footer = stream.read_at(9, end - 9)
        if int.from_bytes(footer[5:], "little") != FOOTER_MAGIC:
            raise ValueError("no seek table at the end of the file")
        count = int.from_bytes(footer[:4], "little")
        table = end - 9 - ENTRY.itemsize * count
        self.entries = np.frombuffer(stream.read_at(ENTRY.itemsize * count, table), ENTRY)
        self.doc_ids = np.frombuffer(stream.read_at(8 * count, table - 8 - 8 * count), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def read(self, i: int) -> bytes:
        """The ids of document number ``i``; raises ValueError if they fail their checksum."""
        packed, size, checksum = self.entries[i].tolist()
        frame = self._stream.read_at(packed, int(self.starts[i]))
        ids = zstandard.ZstdDecompressor().decompress(frame, max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.doc_ids[i]} is damaged")
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      by_word: bool = False, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all documents in ascending id order.

    ``folder`` is a URI that all executors reach. Returns the list of files, already written:
    ``part`` (their order), ``path``, ``docs``, ``tokens`` and ``start`` (ids in earlier files).
    A repeated task writes a new file, and only listed files count. Null texts count as empty;
    rows with equal ids are all written. The ids must be integers; null ones come first.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(tokenizer, by_word), None
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:05d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                files, local = _open_folder(path)
                files.create_dir(os.path.dirname(local), recursive=True)
                writer = TokenFileWriter(stream := files.open_output_stream(local, compression=None))
            for chunk in chunks(batch.column(1), ENCODED_BYTES):
                doc_ids = batch.column(0).slice(chunk.first, len(chunk)).to_pylist()
                for doc_id, ids in zip(doc_ids, encode(chunk.strings()), strict=True):
                    writer.add(NO_ID if doc_id is None else doc_id, ids + end)
        if writer is not None:
            count = writer.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "docs": count,
                                               "tokens": writer.tokens}])

    files = settle(
        docs.select(F.col(id_col), F.col(text_col))
        .repartitionByRange(id_col).sortWithinPartitions(id_col)
        .mapInArrow(write, "part long, path string, docs long, tokens long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    return files.join(F.broadcast(starts), "part")       # one row per file


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the listed files: id, ``start`` (ids before it) and ``ids`` (binary)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, local = _open_folder(row["path"])
                with system.open_input_file(local) as stream:
                    file = TokenFile(stream)
                    sizes = file.entries["size"].astype(np.int64) // 4
                    starts = row["start"] + np.cumsum(sizes) - sizes
                    for lo in range(0, len(sizes), 256):
                        rows = range(lo, min(lo + 256, len(sizes)))
                        ids = file.doc_ids[lo:lo + 256]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids, mask=ids == NO_ID), pa.array(starts[lo:lo + 256]),
                             pa.array([file.read(i) for i in rows], pa.binary())],
                            [id_col, "start", "ids"])

    return files.select("path", "start").mapInArrow(read, f"`{id_col}` long, start long, ids binary")
