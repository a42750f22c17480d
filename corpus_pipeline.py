"""From raw documents to model input, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one
before kept.  ``run`` writes every stage's result to the shared folder and reads
it again, so an executor lost later costs no earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.decontaminate import without_passages
from creditflow.llm.langid import in_known_language
from creditflow.llm.near_dups import without_near_duplicates
from creditflow.llm.pieces import PieceModel, encode
from creditflow.llm.pii import without_personal_data
from creditflow.llm.textblocks import stored


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts, texts without letters, unknown scripts."""
    return in_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _with_length(without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def no_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return _with_length(without_personal_data(docs))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids that a model reads; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    return encode(docs, PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", no_benchmark_passages),
    ("personal data", no_personal_data),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
