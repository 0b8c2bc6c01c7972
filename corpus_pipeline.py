"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents that the one before it kept, with all their columns, and
its result is written as Parquet in the shared checkpoint folder before the next one
reads it, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontaminate, language_id, line_templates, near_dup, packing
from starloom.llm.text_arrays import free_name
from starloom.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that have a language: those without any letter go.

    Where no document is labelled, no language is known and every text with a letter stays.
    """
    model = language_id.fit_languages(docs)
    language, score = free_name(docs, "language"), free_name(docs, "language_score")
    found = language_id.predict_languages(docs, model, language=language, score=score)
    return found.where((found[language] != language_id.UNKNOWN) | found["text"].rlike(r"\p{L}")).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents; every document stays."""
    return line_templates.drop_recurring_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates by five-word shingles."""
    return near_dup.drop_near_duplicates(docs, words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
