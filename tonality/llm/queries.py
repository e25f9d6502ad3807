"""The corpus operators applied to whole tables of a folder.

Each function takes the session and the folder that holds ``documents``, ``pages``, ``labels`` and
``benchmark``, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import rows_with_ids
from tonality.llm.decontaminate import find_contamination, load_items
from tonality.llm.exact_dedup import exact_duplicates
from tonality.llm.jaccard_join import Similarity, similar_groups
from tonality.llm.licenses import scan_licenses
from tonality.llm.merkle import build_tree, fold_proof, prove_rows, row_digest
from tonality.llm.minhash import near_copies
from tonality.llm.periodic import periodic_runs
from tonality.llm.repeats import remove_spans, repeated_spans
from tonality.llm.shards import hilbert_shards
from tonality.llm.mixing import mix_documents
from tonality.llm.token_files import read_token_files, write_token_files
from tonality.llm.toxicity import score_toxicity, train_toxicity
from tonality.llm.url_filter import UrlRule, judge_urls
from tonality.session import read_table, scratch_path

URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]
# Hosts named for link schemes and unsolicited sales, blocked where no rule decides.
JUNK_HOSTS = ["*spam-**", "*-spam*", "*cheap-**", "*casino**", "*-pills**"]
SHARDS = 40
# Toxic from this probability.
TOXIC = 0.7
# Share of the training tokens that each language should have.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES, JUNK_HOSTS)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(read_table(spark, root, "documents"))
    return (found.withColumn("base_labels", F.array_join("base_labels", ","))
            .withColumn("labels", F.array_join("labels", ",")))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal apart from white space."""
    return exact_duplicates(read_table(spark, root, "documents"))


def index_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode texts into token files and index every document as read back from the files.

    ``tokenizer_dir`` holds the vocabulary file, on every machine; TOKENIZER_DIR names the default.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = scratch_path(docs.sparkSession, "tokens")
    files = write_token_files(docs, folder, tokenizer, END_OF_DOCUMENT, by_word=True)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents."""
    return index_tokens(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier ones have."""
    docs = read_table(spark, root, "documents")
    return remove_spans(docs, repeated_spans(docs)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, along a Hilbert curve of language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert_shards(docs, ["lang", "source", "size"], SHARDS, ties=["size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_table(spark, root, "documents")
    found = find_contamination(docs, load_items(docs, read_table(spark, root, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a third of the labels held out from training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 90 % similarity of their three-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), Similarity(size=3, percent=90))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rate of every document such that the languages meet their token shares.

    Languages are learned from the documents that the labels table lists.
    """
    docs = read_table(spark, root, "documents")
    labelled = rows_with_ids(docs, read_table(spark, root, "labels"), "doc_id")
    mixed = mix_documents(docs, labelled, "lang", LANGUAGE_TARGETS)
    return mixed.select("doc_id", "n_words", *[
        F.get("posterior", F.lit(k)).alias(f"p_{name}") for k, name in enumerate(LANGUAGE_TARGETS)],
        "rate", "copies")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 80 % similarity of their word pairs; the smallest id stays."""
    groups = near_copies(read_table(spark, root, "documents"), size=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests to compare by."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def verify_documents(docs: DataFrame, received_text: str) -> DataFrame:
    """Check the texts in column ``received_text`` against the hash tree of the documents."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "lang", row_digest(*fields, "text").alias("leaf"),
                       row_digest(*fields, received_text).alias("received"))
    steps = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return prove_rows(build_tree(rows, "doc_id", "lang", "leaf")).select(
        "doc_id", "leaf", F.col("group_root").alias("subroot"), "root",
        F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"),
        fold_proof("received", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
