"""Which records a stream drops as late, from the order they arrive in.

An event-time stream filters each micro-batch with the watermark that the batch
before it ran under. When every arriving record is a micro-batch of its own, the fares
of record k are dropped if their window ended at or before

    W_(k-1) = (latest clock among the records before k-1) - delay.

Spark counts the rows that it drops but does not name them. The functions here
name their records. Only a record's place and clock are sorted, never its content;
the records themselves are then joined on their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.clock import parse_clock
from farewatch.functions.jsontext import json_object
from farewatch.functions.schemas import MESSAGE_SCHEMA
from farewatch.operators.messages import count_fares, message_text
from farewatch.session import written


def message_clocks(records: DataFrame, place: str = "msg_offset") -> DataFrame:
    """(``place``, ``clock``, ``fares``) of every message record.

    ``clock`` is null unless the message has fares: others do not move event time.
    """
    parsed = records.select(place, json_object(message_text(F.col("value")), MESSAGE_SCHEMA).alias("m"))
    counted = parsed.select(place, parse_clock(F.col("m.ts")).alias("clock"), F.coalesce(count_fares(F.col("m")), F.lit(0)).alias("fares"))
    return counted.withColumn("clock", F.when(F.col("fares") > 0, F.col("clock")))


def with_prior_clock(clocks: DataFrame, order: list[str], skip: int = 0) -> DataFrame:
    """Add ``prior``: the latest ``clock`` among the records at places before k - ``skip``.

    ``skip`` is 0 (all earlier records) or 1 (all but the one just before). Null clocks
    are ignored. ``order`` must tell all records apart. The records are cut into ranges of
    their order, one task scans each range, and one row per range carries on between them.
    """
    if skip not in (0, 1):
        raise ValueError("skip must be 0 or 1")
    ranged = written(clocks, "clocks").repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranged = written(ranged, "ranged-clocks")
    within = Window.partitionBy("range").orderBy(*order)
    placed = ranged.select(
        "*",
        F.max("clock").over(within.rowsBetween(Window.unboundedPreceding, -1 - skip)).alias("inside"),
        (F.row_number().over(within) == 1).alias("is_first"),
        F.lead(F.lit(False), 1, True).over(within).alias("is_last"),
    )
    # With ``skip``, a range's last record does not count for the first of the next range.
    counts = ~F.col("is_last") if skip else F.lit(True)
    ends = placed.groupBy("range").agg(F.max("clock").alias("latest"), F.max(F.when(counts, F.col("clock"))).alias("but_last"))
    before = Window.orderBy("range")
    carried = ends.select(
        "range",
        F.max("latest").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.greatest(
            F.max("latest").over(before.rowsBetween(Window.unboundedPreceding, -2)), F.lag("but_last").over(before)
        ).alias("before_first"),
    )
    outside = F.when(F.col("is_first"), F.col("before_first")).otherwise(F.col("before"))
    joined = placed.join(F.broadcast(carried), "range")
    return joined.select(*clocks.columns, F.greatest("inside", outside).alias("prior"))


def late_records(clocks: DataFrame, order: list[str], duration: str = "1 minute", delay_seconds: int = 30) -> DataFrame:
    """The ``order`` columns of the records whose fares come after their window has closed.

    All fares of a record carry its ``clock``.
    """
    closed = F.window("clock", duration).end <= F.col("prior") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    # The window function drops rows without a clock, which have no fares that count.
    return with_prior_clock(clocks, order, skip=1).select(*order, closed.alias("late")).where("late").drop("late")
