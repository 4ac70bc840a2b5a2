"""The keep-lowest price table: reduce, compare and merge.

The table is keyed by KEY = (window start ``ts``, origin, destination,
departureTime), with a null departureTime matching null.  Merging follows one
rule: a new KEY is inserted; a strictly lower amount replaces amount and flight
together; an equal or higher amount is discarded; nothing is deleted.

Every comparison here is a single aggregation over the union of stored and
incoming rows, grouped by KEY.  That needs one shuffle, no join, treats null
keys as equal by construction, and combines partial results map-side, so a
key holding many rows is never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.schemas import KEY, MINIMUM_COLUMNS

STORED, INCOMING = 0, 1


def reduce_prices(prices: DataFrame) -> DataFrame:
    """One row per KEY: the lowest amount, ties to the lowest flightNumber.

    This is how the table is read: rows appended by earlier merges or left by
    colliding inserts collapse to the row the keep-lowest rule keeps.
    """
    best = (
        prices.where(F.col("amount").isNotNull())
        .groupBy(*KEY)
        .agg(F.min(F.struct("amount", "flightNumber")).alias("b"))
    )
    return best.select(*KEY, "b.flightNumber", "b.amount").select(*MINIMUM_COLUMNS)


def _tagged(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    cols = MINIMUM_COLUMNS
    both = stored.selectExpr(*cols, f"{STORED} AS side").union(incoming.selectExpr(*cols, f"{INCOMING} AS side"))
    return both.where("amount IS NOT NULL")


def merge_lowest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The table after merging ``incoming`` into ``stored`` (both may hold
    several rows per KEY).  Ties keep the stored row; within one side the
    lowest flightNumber wins."""
    best = (
        _tagged(stored, incoming)
        .groupBy(*KEY)
        .agg(F.min(F.struct("amount", "side", "flightNumber")).alias("b"))
    )
    return best.select(*KEY, "b.flightNumber", "b.amount").select(*MINIMUM_COLUMNS)


def merge_actions(stored: DataFrame, incoming: DataFrame, one_task: bool = False) -> DataFrame:
    """For each incoming KEY: what the merge does and with which amounts.

    Columns: KEY, ``flightNumber`` and ``amount`` (the incoming cheapest),
    ``stored_amount`` (null for a new KEY) and ``action``: ``insert``,
    ``lower`` (stored amount strictly greater) or ``keep``.

    ``one_task`` compares few rows in a single task, without a shuffle. The steps are
    SQL texts, which a job that merges every few moments builds much faster than columns.
    """
    rows = _tagged(stored, incoming)
    best = (
        (rows.coalesce(1) if one_task else rows)
        .groupBy(*KEY)
        .agg(
            F.expr(f"min(CASE WHEN side = {INCOMING} THEN struct(amount, flightNumber) END) AS inc"),
            F.expr(f"min(CASE WHEN side = {STORED} THEN amount END) AS stored_amount"),
        )
        .where("inc IS NOT NULL")
    )
    action = "CASE WHEN stored_amount IS NULL THEN 'insert' WHEN stored_amount > inc.amount THEN 'lower' ELSE 'keep' END"
    return best.selectExpr(*KEY, "inc.flightNumber", "inc.amount", "stored_amount", f"{action} AS action")


def price_changes(stored: DataFrame, incoming: DataFrame, one_task: bool = False) -> DataFrame:
    """Rows one merge must append: new KEYs and strictly lower prices.

    Appending these and reducing again gives ``merge_lowest``; a replayed
    batch yields no rows, since every row it would add is now a tie.
    """
    acts = merge_actions(stored, incoming, one_task).where("action <> 'keep'")
    return acts.selectExpr(*MINIMUM_COLUMNS, "action AS change")


def savings_by_waiting(prices: DataFrame) -> DataFrame:
    """What waiting brought, per origin, destination and whole days before departure.

    Each kept price is compared with the lowest one of the same departure in all later
    windows: ``prices`` counts those that have a later one, ``fell`` those with a lower
    one later, and ``mean_saving`` is the mean difference, 0 where the price did not fall.
    Prices without a departure time, or at or after it, are left out.
    """
    live = prices.where(F.col("departureTime") > F.col("ts"))
    lowest = live.groupBy(*KEY).agg(F.min("amount").alias("amount"))
    later = Window.partitionBy("origin", "destination", "departureTime").orderBy("ts").rowsBetween(1, Window.unboundedFollowing)
    seen = lowest.withColumn("low", F.min("amount").over(later)).where(F.col("low").isNotNull())
    ahead = F.floor((F.unix_micros("departureTime") - F.unix_micros("ts")) / F.lit(86_400_000_000)).cast("int")
    return seen.groupBy("origin", "destination", ahead.alias("lead_days")).agg(
        F.count("*").alias("prices"),
        F.count_if(F.col("low") < F.col("amount")).alias("fell"),
        F.avg(F.greatest(F.col("amount") - F.col("low"), F.lit(0.0))).alias("mean_saving"),
    )


def duplicate_keys(prices: DataFrame) -> DataFrame:
    """KEYs stored more than once, with how many rows and distinct prices."""
    return (
        prices.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("flightNumber", "amount")).alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
    )


def price_documents(prices: DataFrame) -> DataFrame:
    """One JSON document per KEY with the six price fields.

    Timestamps are written as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, a null
    departureTime as JSON null, amount as a JSON number.
    """
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

    def clock(c: str):
        return F.date_format(F.to_utc_timestamp(F.col(c), F.current_timezone()), fmt)

    doc = F.to_json(
        F.struct(
            clock("ts").alias("ts"),
            F.col("origin"),
            F.col("destination"),
            clock("departureTime").alias("departureTime"),
            F.col("flightNumber"),
            F.col("amount"),
        ),
        {"ignoreNullFields": "false"},
    )
    return prices.select(*KEY, doc.alias("doc"))
