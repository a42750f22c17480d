"""Ready-made jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import (
    decontaminate, html_text, langid, near_dups, phrases, pii, quality, repeated_words, repeats, simhash, token_counts,
)
from creditflow.llm.pieces import PieceModel, decode, encode


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group and whether it is the one to keep."""
    return near_dups.near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; profiles are learned from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    profiles = langid.learn_profiles(docs.where(~langid.held_out()))
    return langid.predict_language(docs, profiles).select(
        "row.doc_id", langid.held_out("row.doc_id").alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontaminate.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document: counts and a digest of the plain spans, and the list of all spans."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("row.doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; only the process that plans the job reads it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_piece_counts(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Words and greedy word pieces of each document, for planning how much text a training run gets."""
    pieces = token_counts.vocabulary(model or _tokenizer("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), pieces).select("row.doc_id", "n_words", "n_tokens")


def piece_encoding(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Each document as piece ids, and whether decoding them gives its text again."""
    pieces = PieceModel.load(model or _tokenizer("piece_bpe_32k.model"))
    rows = decode(encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), pieces), pieces)
    return rows.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once strings that an earlier document holds are cut."""
    found = repeats.without_repeated_strings(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once word passages that occur more than once are cut."""
    found = repeated_words.without_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    found = html_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality figures of each document and whether it is good enough to keep."""
    columns = ["row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(*columns)


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal digits and its group of similar fingerprints."""
    found = simhash.fingerprint_groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
