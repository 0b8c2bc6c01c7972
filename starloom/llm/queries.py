"""Each corpus operator applied to the tables of a folder, one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontaminate, language_id, line_templates, main_text, near_dup, packing, pii, suffix_dedup, token_files, vector_search
from starloom.session import scratch_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens, with a checksum of
    the ids in each piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by two-word shingles."""
    return near_dup.near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what a reader finds in them."""
    path = scratch_location(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(documents.where(~held_out))
    found = language_id.predict_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_articles(_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = _table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(rows, rows.where("vec_id % 20 = 0"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    Their secret key is the environment variable ``PSEUDONYM_KEY`` of the process that
    starts the job; without it the job fails.
    """
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise RuntimeError("no key for pseudonyms: set PSEUDONYM_KEY")
    return pii.pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), key)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What 200-byte strings that occur twice leave of every document."""
    found = suffix_dedup.remove_repeats(_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
