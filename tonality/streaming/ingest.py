"""Continuous ingestion of labelled reviews.

Rows arrive in ingestion order with late and repeated rows. Each review id is kept once: the
stream's de-duplication state (keyed by id, stored in the checkpoint) drops every later copy, even
one that arrives days later, and no watermark is used because ids may arrive in any order. On a
large deployment use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``),
which keeps this state on local disk instead of the JVM heap.

Each micro-batch is validated once: rows that fail a check go to the quarantine table with the
first failed reason, the rest to the clean table. Both sinks are idempotent per batch id, so a
restart from the checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonality.functions.labels import polarity, rejection_reason
from tonality.streaming.sinks import write_batch

CLEAN_COLUMNS = ("review_id", "product_id", "text", "polarity", "created_at")


def validate_stream(stream: DataFrame) -> DataFrame:
    """One row per review id with ``polarity`` and ``reason`` (null for a valid review)."""
    return (
        stream.dropDuplicates(["review_id"])
        .withColumn("polarity", polarity("sentiment"))
        .withColumn("reason", rejection_reason("text", "sentiment"))
    )


def start_review_ingest(stream: DataFrame, clean_table: str, quarantine_table: str,
                        checkpoint: str, trigger: dict | None = None,
                        query_name: str | None = None) -> StreamingQuery:
    """Start the ingestion query; returns the running ``StreamingQuery``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(tagged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS),
                        clean_table, batch_id)
            write_batch(tagged.where(F.col("reason").isNotNull()).select("review_id", "reason"),
                        quarantine_table, batch_id)
        finally:
            tagged.unpersist()

    writer = validate_stream(stream).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
