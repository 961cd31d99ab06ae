"""Corpus jobs over the tables of a folder: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmine.llm import language_id, secret_scan
from docmine.llm.chat_format import format_chats
from docmine.llm.decontamination import find_leaks
from docmine.llm.jaccard_join import jaccard_join
from docmine.llm.line_quality import line_quality
from docmine.llm.lm_scoring import score_documents
from docmine.llm.mixing import mix_sources
from docmine.llm.register_join import register_join
from docmine.llm.repeat_removal import remove_repeats
from docmine.llm.token_alignment import align_tokenizers
from docmine.session import ensure_checkpoint_dir
from docmine.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their five-word shingles."""
    return jaccard_join(read_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of each document under a model of the corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    docs = read_table(spark, tables_dir, "documents")
    model = secret_scan.train(secret_scan.samples_from(docs))
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), model).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("found")).alias("spans"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.identify(docs, F.col("text"), models, reject=False).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.usual")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix of sources takes each document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether it survives cleaning."""
    docs = read_table(spark, tables_dir, "documents")
    judged = docs.select("doc_id", line_quality(F.col("text")).alias("found"))
    return judged.select("doc_id", *[f"found.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")])


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations with legal roles, rendered for training."""
    return format_chats(read_table(spark, tables_dir, "conversations"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in each document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))


def register_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles, and the one to keep."""
    return register_join(read_table(spark, tables_dir, "documents"))
