"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's ``docs``; all stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.llm import decontamination, packing, quality, secrets, simhash
from farewatch.llm.queries import MIN_QUALITY, quality_model
from farewatch.llm.shared import written
from farewatch.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_score(model) >= MIN_QUALITY)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_matches(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; no document goes."""
    model = secrets.train(secrets.labelled_samples(docs))
    masked = secrets.redact(secrets.find_secrets(docs, model))
    changed = F.size("secret_spans") > 0
    return masked.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_distinct_texts),
    ("benchmark", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
