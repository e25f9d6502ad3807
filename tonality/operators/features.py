"""Term counting, vocabularies, TF-IDF weights and hashed features in long form.

Documents become rows ``(id..., term, count)`` and weights ``(id..., term, weight)``, so the
vocabulary, document frequencies and models stay distributed DataFrames rather than in-memory
matrices. Two IDF definitions are supported, because the model families were specified with both:

* smoothed (word features): ``idf = ln((n + 1) / (df + 1)) + 1``; unseen terms are dropped before the
  L2 norm is taken;
* hashed (bucket features): ``idf = ln((n + 1) / (df + 1))``; a bucket unseen at fit time keeps
  ``ln(n + 1)``, and rows are not normalised.

``n`` counts documents as rows: repeated rows count each time, and documents without tokens count.
Where a table holds exact copies of a row, ``collapse_copies`` folds them into one row with a
``copies`` column, and every aggregate here can weight by it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.session import checkpoint_dir

NUM_BUCKETS = 10_000

# Most "hot" terms, the commonest ones, that joins on the term ship to every task.
MAX_HOT_TERMS = 100_000


def collapse_copies(df: DataFrame, key: str | Sequence[str], cols: Sequence[str],
                    copies: str = "copies") -> DataFrame:
    """One row per key with its values and how many rows carried it.

    Rows sharing a key must be exact copies, so the values taken are the same whichever row wins.
    The result is hash-partitioned on the key, which later per-document aggregations reuse.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias(copies))


def term_frequencies(terms: Column) -> Column:
    """The distinct terms of an array with their counts, as an array of ``(term, count)``.

    Equal terms are neighbours once sorted. The arrays are bound to lambda variables, so that they
    are computed once rather than per element.
    """
    def counted(words: Column) -> Column:
        last = F.transform(words, lambda w, i: F.when(~w.eqNullSafe(F.get(words, i + 1)), i + 1))
        return F.transform(F.array(F.filter(last, lambda end: end.isNotNull())), lambda ends: F.transform(
            ends, lambda end, k: F.struct(
                F.get(words, end - 1).alias("term"),
                (end - F.coalesce(F.get(ends, k - 1), F.lit(0))).cast("long").alias("count"))))[0]

    return F.transform(F.array(F.sort_array(terms)), counted)[0]


def term_counts(docs: DataFrame, id_cols: Sequence[str], terms: str | Column,
                carry: Sequence[str] = ()) -> DataFrame:
    """``(id..., carry..., term, count)``: occurrences of each term in each document (unique ids).

    Each document is counted on its own: nothing is shuffled, and a task holds one document at a
    time. Rows stay partitioned as ``docs`` is.
    """
    terms_col = F.col(terms) if isinstance(terms, str) else terms
    return docs.select(*id_cols, *carry, F.inline(term_frequencies(terms_col)))


def document_frequencies(docs: DataFrame, terms: str | Column,
                         copies: str | None = None) -> DataFrame:
    """``(term, df)``: how many documents (rows, or summed ``copies``) contain each term.

    Each document contributes its distinct terms once; the partial aggregation before the shuffle
    absorbs very frequent terms, so no term key becomes a hot partition.
    """
    terms_col = F.col(terms) if isinstance(terms, str) else terms
    weight = F.col(copies) if copies else F.lit(1)
    exploded = docs.select(weight.alias("_w"), F.explode(F.array_distinct(terms_col)).alias("term"))
    return exploded.groupBy("term").agg(F.sum("_w").cast("long").alias("df"))


def smoothed_idf(df_col: Column, n_docs: int | Column) -> Column:
    """ln((n + 1) / (df + 1)) + 1."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log((n + F.lit(1.0)) / (df_col + F.lit(1.0))) + F.lit(1.0)


def hashed_idf(df_col: Column, n_docs: int | Column) -> Column:
    """ln((n + 1) / (df + 1))."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log((n + F.lit(1.0)) / (df_col + F.lit(1.0)))


def count_documents(docs: DataFrame, copies: str | None = None) -> int:
    """Number of documents, as rows or summed copies (one scalar to the driver)."""
    if copies:
        value = docs.agg(F.sum(copies)).first()[0]
        return int(value or 0)
    return docs.count()


def fit_vocabulary(docs: DataFrame, terms: str | Column, copies: str | None = None,
                   n_docs: int | None = None) -> tuple[DataFrame, int]:
    """``(term, df, idf)`` with the smoothed IDF, plus the document count it was fitted on.

    Every term that occurs is kept: no frequency cut-off and no size cap. The vocabulary is a
    fitted artefact that several joins read, so it is written once to the checkpoint folder; that
    also cuts its lineage, so a lost executor re-reads it instead of re-tokenising the corpus.
    """
    n = count_documents(docs, copies) if n_docs is None else n_docs
    checkpoint_dir(docs.sparkSession)
    vocab = document_frequencies(docs, terms, copies).withColumn("idf", smoothed_idf(F.col("df"), n))
    return vocab.checkpoint(), n


def hot_term_cut(vocabulary: DataFrame, max_hot: int = MAX_HOT_TERMS) -> int | None:
    """Document frequency from which a term is joined by broadcast, or None when no term is hot.

    It is the smallest power of two that at most ``max_hot`` terms reach, and 1 if all terms fit.
    """
    sizes = vocabulary.groupBy(F.length(F.bin("df")).alias("digits")).count().collect()
    cut, held = None, 0
    for digits, n in sorted(sizes, reverse=True):
        held += n
        if held > max_hot:
            return cut
        cut = 1 << (digits - 1)
    return cut and 1


def _join_parts(rows: DataFrame, table: DataFrame, cut: int | None) -> list[DataFrame]:
    """The join of ``join_on_term`` as one part for hot terms, where rows don't move, and the rest."""
    if cut is None:
        return [rows.join(table, "term")]
    hot = table.where(F.col("df") >= F.lit(cut))
    found = rows.join(F.broadcast(hot), "term")
    if cut == 1:
        return [found]
    rare = rows.join(F.broadcast(hot.select("term")), "term", "left_anti")
    return [found, rare.join(table.where(F.col("df") < F.lit(cut)), "term")]


def join_on_term(rows: DataFrame, table: DataFrame, cut: int | None) -> DataFrame:
    """Inner join of many rows per term with ``table``, which has one row per term and ``df``.

    A shuffle join would move every row, and all rows of a common term to one task. Terms with
    ``df >= cut`` (see ``hot_term_cut``) are joined by broadcast, where the rows never move. Only
    rows of other terms go through an ordinary join.
    """
    return reduce(DataFrame.unionByName, _join_parts(rows, table, cut))


def document_norms(counts: DataFrame, vocabulary: DataFrame, id_cols: Sequence[str],
                   hot_cut: int | None = None) -> DataFrame:
    """``(id..., norm)``: L2 norm of count x idf of each document with a term in the vocabulary.

    ``hot_cut`` as for ``normalised_weights``.
    """
    cut = hot_cut if hot_cut is not None else hot_term_cut(vocabulary)
    raw = F.col("count") * F.col("idf")
    return join_on_term(counts.select(*id_cols, "term", "count"), vocabulary.select("term", "df", "idf"),
                        cut).groupBy(*id_cols).agg(F.sqrt(F.sum(raw * raw)).alias("norm"))


def normalised_weights(counts: DataFrame, vocabulary: DataFrame, id_cols: Sequence[str],
                       carry: Sequence[str] = (), hot_cut: int | None = None) -> DataFrame:
    """``(id..., carry..., term, weight)``: count x idf scaled to unit L2 norm per document.

    The inner join drops terms outside the vocabulary before the norm is taken. Hot terms are
    joined by broadcast (``join_on_term``), from ``hot_cut`` or a cut computed here; so the
    vocabulary should be materialised (checkpointed or persisted). Ids must not be null. Only norms
    and rare terms are shuffled if ``counts`` is partitioned on the id.
    """
    cut = hot_cut if hot_cut is not None else hot_term_cut(vocabulary)
    parts = [part.withColumn("_raw", F.col("count") * F.col("idf"))
             for part in _join_parts(counts, vocabulary.select("term", "df", "idf"), cut)]
    norms = reduce(DataFrame.unionByName, [part.select(*id_cols, "_raw") for part in parts]).groupBy(
        *id_cols).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    # Hashing the norms spares sorting the many weights.
    return reduce(DataFrame.unionByName, [
        part.join(norms.hint("shuffle_hash"), list(id_cols)).select(
            *id_cols, *carry, "term", (F.col("_raw") / F.col("_norm")).alias("weight"))
        for part in parts])


def hashed_term_counts(docs: DataFrame, id_cols: Sequence[str], tokens: str | Column,
                       num_buckets: int = NUM_BUCKETS, carry: Sequence[str] = ()) -> DataFrame:
    """``(id..., carry..., bucket, tf)``: token counts per MurmurHash3 bucket (seed 42).

    Uses MLlib's ``HashingTF`` (MurmurHash3 x86 32-bit of the UTF-8 bytes, non-negative modulo),
    which differs from SQL ``hash()`` on strings whose length is not a multiple of four. The sparse
    vector is unpacked in the JVM; nothing is shuffled.
    """
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    prepared = docs.select(*id_cols, *carry,
                           F.coalesce(tok, F.array().cast("array<string>")).alias("_tokens"))
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_buckets).transform(prepared)
    vec = F.unwrap_udt("_tf")
    return (
        hashed.select(*id_cols, *carry,
                      F.inline(F.arrays_zip(vec.getField("indices").alias("bucket"),
                                            vec.getField("values").alias("tf"))))
    )


def token_buckets(tokens: DataFrame, token: str = "token",
                  num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add ``bucket`` to a table of single tokens, with the same hash as ``hashed_term_counts``."""
    prepared = tokens.withColumn("_one", F.array(F.col(token)))
    hashed = HashingTF(inputCol="_one", outputCol="_tf", numFeatures=num_buckets).transform(prepared)
    return hashed.withColumn(
        "bucket", F.element_at(F.unwrap_udt("_tf").getField("indices"), 1)).drop("_one", "_tf")


def fit_hashed_idf(docs: DataFrame, tokens: str | Column, num_buckets: int = NUM_BUCKETS,
                   copies: str | None = None) -> tuple[DataFrame, int]:
    """``(bucket, df, idf)`` for every bucket 0..num_buckets-1, plus the document count.

    ``df`` counts documents with at least one token in the bucket. The table has exactly
    ``num_buckets`` rows, a fixed bound, so it may be broadcast to the scoring side.
    """
    spark = docs.sparkSession
    n = count_documents(docs, copies)
    weight = [F.col(copies).alias("_w")] if copies else [F.lit(1).alias("_w")]
    column = F.col(tokens) if isinstance(tokens, str) else tokens
    per_doc = hashed_term_counts(docs.select(*weight, column.alias("_terms")), ["_w"], "_terms",
                                 num_buckets)
    # Each (document, bucket) pair appears once per document in the unpacked sparse vector.
    df_counts = per_doc.groupBy("bucket").agg(F.sum("_w").cast("long").alias("df"))
    buckets = spark.range(num_buckets).select(F.col("id").cast("int").alias("bucket"))
    table = (
        buckets.join(F.broadcast(df_counts), "bucket", "left")
        .select("bucket", F.coalesce(F.col("df"), F.lit(0)).cast("long").alias("df"))
        .withColumn("idf", hashed_idf(F.col("df"), n))
    )
    return table, n


def unseen_bucket_idf(n_docs: int) -> float:
    """IDF of a bucket with no training document: ln(n + 1)."""
    return math.log(n_docs + 1.0)
