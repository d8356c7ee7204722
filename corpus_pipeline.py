"""Turn raw documents into a mixed, encoded training corpus in five stages.

Each stage is a function of (spark, docs, tables folder) that works on all
documents its predecessor kept. ``run`` writes every stage's result as Parquet
in the session's shared checkpoint folder and reads it back for the next one,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import language, mixing, pieces, secrets, simhash
from shoplens.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.accepted_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.distinct_documents(docs, shingle_words=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials that look live; all documents stay."""
    return secrets.mask_live_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take words of each source by weight, some of them more than once."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add every document's piece ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded corpus of the folder's documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "corpus_stage")
    return docs
