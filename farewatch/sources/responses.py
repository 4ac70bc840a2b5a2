"""Saved provider answers: as a table, or as one raw body per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_saved_bodies(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per file under ``path``: ``file`` (its name) and ``body`` (the
    whole file as text), the shape a collector that saves raw answers leaves.

    With ``stream=True`` new files are picked up as they arrive.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.option("wholetext", "true").format("text").load(path)
    return raw.select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("body"))
