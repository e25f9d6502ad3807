"""Compress a JSON-lines corpus into gzip text shards.

Lines are read as raw text without parsing, so every record stays byte for byte (escapes, invalid
JSON, empty lines); a CR before the LF is dropped, as line readers do. gzip streams cannot be split,
so the output is many shards written in parallel, one per task. Input files are never touched, and
an existing output folder is an error unless overwriting is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``value``: one row per LF-terminated line of the text files (gzip or plain, by extension).

    Only LF ends a line, so a CR inside a record stays; one CR right before the LF is dropped.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def compress_corpus(spark: SparkSession, source: str | Sequence[str], destination: str,
                    overwrite: bool = False, num_shards: int | None = None) -> DataFrame:
    """Write the lines of ``source`` as gzip text shards in ``destination``; return them read back.

    ``num_shards`` repartitions (round-robin) before writing; by default each input split becomes
    one shard.
    """
    lines = read_corpus_lines(spark, source)
    if num_shards:
        lines = lines.repartition(num_shards)
    mode = "overwrite" if overwrite else "errorifexists"
    lines.write.mode(mode).option("compression", "gzip").text(destination)
    # The written lines have lost their line ends, so a CR that is left belongs to the record.
    return spark.read.option("lineSep", "\n").text(destination)


def line_multiset(lines: DataFrame) -> DataFrame:
    """``(value, copies)``: each distinct line with its number of occurrences."""
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
