"""Streaming load of country documents into the indicator fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import indicators
from starloom.sources.schemas import COUNTRY_INDICATORS
from starloom.streaming.sinks import run_to_end


def document_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COUNTRY_INDICATORS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def ingest_indicator_documents(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Flatten and clean each arriving document as the batch job does and append its
    surviving values, in the fact's form, to ``target``. A surviving year that is no
    number stops the stream with that error."""
    docs = document_stream(spark, landing, files_per_batch)
    fact = indicators.fact_indicator_value(indicators.flatten_indicators(indicators.flatten_indicator_leaves(docs)), validate=False)
    q = (
        fact.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.schema(fact.schema).parquet(target)
