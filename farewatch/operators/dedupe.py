"""Re-published records on the message topic.

Copies are found by grouping on the exact value bytes.  The grouping is an
aggregate with map-side combine, so a value published many times (a hot
group) is reduced per task before the shuffle, and no step gathers one
group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = ["msg_offset", "topic", "kpartition", "msg_time", "key"]


def first_copies(records: DataFrame) -> DataFrame:
    """One record per distinct non-null value: the copy with the lowest offset,
    plus ``copies``, the number of records holding that value."""
    fields = [c for c in RECORD_FIELDS if c in records.columns]
    grouped = (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct(*fields)).alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    return grouped.select(*[F.col("first")[c].alias(c) for c in fields], "value", "copies")


def republished_per_hour(records: DataFrame) -> DataFrame:
    """Per arrival hour: records, bytes, empty records and re-published copies.

    A non-null record is either the first copy of its value or a re-published
    one, so copies = non-null records - first copies, counted per hour without
    joining records back to their value groups.
    """
    hour = F.date_trunc("hour", "msg_time").alias("hour")
    volume = records.groupBy(hour).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("value").isNull()).alias("empty"),
        F.count("value").alias("_present"),
    )
    firsts = (
        records.where(F.col("value").isNotNull())
        .groupBy(F.sha2("value", 256).alias("digest"))
        .agg(F.min(F.struct("msg_offset", "msg_time")).alias("f"))
        .groupBy(F.date_trunc("hour", "f.msg_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    joined = volume.join(firsts, "hour", "left")
    return joined.select(
        "hour",
        "records",
        "bytes",
        "empty",
        (F.col("_present") - F.coalesce(F.col("_firsts"), F.lit(0))).cast("bigint").alias("copies"),
    )
