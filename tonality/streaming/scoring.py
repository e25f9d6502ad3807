"""Continuous scoring of incoming reviews with a Naive Bayes model trained before the stream.

Redelivered messages repeat an id; the stream keeps the first copy per id in its checkpointed
state and never scores an id twice, whenever the copy arrives. Each micro-batch is scored with one
join against the model's term table (a static, persisted DataFrame) and written to an idempotent
per-batch sink.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonality.functions.text import tokenize_words
from tonality.operators.bayes import NaiveBayesModel
from tonality.streaming.sinks import write_batch


def start_incoming_scoring(stream: DataFrame, model: NaiveBayesModel, table: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Score each new incoming id: ``incoming_id, product_id, received_at, score_<c>...,
    prediction``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)     # it is read several times
        try:
            scored = model.score(batch.select("incoming_id", "text"), "incoming_id",
                                 tokenize_words("text"))
            out = batch.select("incoming_id", "product_id", "received_at").join(
                scored, "incoming_id").select(
                "incoming_id", "product_id", "received_at",
                *[F.col("scores")[i].alias(f"score_{c}") for i, c in enumerate(model.classes)],
                "prediction",
            )
            write_batch(out, table, batch_id)
        finally:
            batch.unpersist()

    writer = stream.dropDuplicates(["incoming_id"]).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
