"""Runnable corpus jobs: each takes a session and a tables folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_pairs, html_text, language, mixing, passages, pieces, quality_model, quality_rules, secrets, simhash, vector_codes
from shoplens.session import materialize


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    return mixing.words_taken(_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with their places and how many look live."""
    found = secrets.span_digest(secrets.scan(_documents(spark, tables_dir)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.col("places").alias("spans"), "n_live")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, and whether they decode to the same text."""
    return pieces.encode_documents(_documents(spark, tables_dir)).select("doc_id", "n_ids", "ids", "restored")


def byte_pair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many byte-level BPE tokens every document has, and digests of its ids and of the bytes they spell."""
    found = byte_pairs.encode_documents(_documents(spark, tables_dir).select("doc_id", "text"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.col("n_ids").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, how sure it is, and whether the document is accepted."""
    return language.identify(_documents(spark, tables_dir), keep=("doc_id",)).select(
        "doc_id", "language", "confidence", F.col("accepted").alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    found = quality_rules.judged(_documents(spark, tables_dir), report=quality_rules.BASE).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", *quality_rules.BASE, failed.alias("base_failed"), "kept")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the ids; the others are held out."""
    docs = _documents(spark, tables_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = quality_model.train(docs.where("not held_out"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.select("doc_id", "held_out", quality_model.scored(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that more than one document has, with the first document of each cluster."""
    return passages.repeated_passages(_documents(spark, tables_dir))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's short code, its error, and the error summed over its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found, books = vector_codes.encode_vectors(vectors)
    found = materialize(found.select("vec_id", "label", "code", "error"), "vector_codes")
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books and books.digest()).cast("string").alias("codebooks_sha256"))
