"""The message topic: publish common messages and read them back.

Records are unkeyed: ``key`` is null and ``value`` is the UTF-8 JSON text
of one message, one record per message.  Two sinks are supported:

* ``"kafka"``: Spark's Kafka connector (``kafka.bootstrap.servers`` and
  ``topic`` in ``options``; ``kafka.acks`` / ``kafka.retries`` pass through).
  It needs the spark-sql-kafka package on the classpath.
* ``"parquet"`` (default): a folder of records, used for backfills, tests
  and offline runs.  Extra columns (such as ``response_id``) are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.functions.schemas import TOPIC_SCHEMA


def as_records(encoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Turn encoded messages (``value`` text) into unkeyed topic records."""
    keep = keep or []
    return encoded.select(*keep, F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def write_messages(records: DataFrame, path: str | None = None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish records, one per message, to a folder or a Kafka topic."""
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("kafka.acks", "1")
        options.setdefault("kafka.retries", "3")
        records.select("key", "value").write.format("kafka").options(**options).save()
        return
    if path is None:
        raise ValueError("a folder path is needed for file sinks")
    records.write.format(fmt).options(**options).save(path)


def read_messages(spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read published records back (``key``, ``value`` and any kept columns)."""
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return spark.read.format("kafka").options(**options).load()
    return spark.read.format(fmt).options(**options).load(path)


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read saved topic records with the fixed topic schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)
