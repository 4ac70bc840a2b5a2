"""Export price documents to a folder or a document store.

``fmt="json"`` (default) writes one JSON document per line.  ``fmt="mongodb"``
hands the rows to the MongoDB Spark connector (its package must be on the
classpath; pass ``connection.uri``, ``database`` and ``collection`` in
``options``); documents are written as structured rows, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_documents(docs: DataFrame, path: str | None = None, fmt: str = "json", options: dict | None = None) -> None:
    """Write ``price_documents`` output (KEY columns and ``doc`` text)."""
    options = dict(options or {})
    if fmt == "mongodb":
        schema = "ts string, origin string, destination string, departureTime string, flightNumber string, amount double"
        rows = docs.select(F.from_json("doc", schema).alias("d")).select("d.*")
        rows.write.format("mongodb").mode("append").options(**options).save()
        return
    if path is None:
        raise ValueError("a folder path is needed for file sinks")
    docs.select(F.col("doc").alias("value")).write.options(**options).text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON lines back as ``doc`` text."""
    return spark.read.text(path).select(F.col("value").alias("doc"))

