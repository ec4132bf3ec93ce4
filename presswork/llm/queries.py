"""Jobs over the corpus tables of one folder, each returning one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import (decontaminate, jaccard_join, mixing, neighbours, quality, secret_scan, sharding,
                           suffix_dedup, token_counts)
from presswork.llm.tables import read_table


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and those items."""
    found = decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"), "spans")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that recur in the corpus."""
    left = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar documents and number of links of every document."""
    return jaccard_join.join_similar(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes, words and greedy word pieces of every document.

    ``vocabulary`` is a rank file; by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.read_ranks(path))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    base = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in base],
        F.sha2(secret_scan.join_spans(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        secret_scan.join_spans(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, posterior quality and verdict of every document."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    mixed = mixing.mix_documents(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards of near-equal bytes."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.find_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
