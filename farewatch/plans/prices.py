"""Jobs over the kept price table (``stored_prices``) and merges into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewatch.functions.clock import CLOCK_PATTERN
from farewatch.functions.schemas import KEY, MINIMUM_COLUMNS, TOPIC_SCHEMA
from farewatch.operators import prices as ops
from farewatch.operators.fares import windowed
from farewatch.operators.messages import parse_fares
from farewatch.plans.messages import FARE_ROWS_CTE_SQL
from farewatch.session import prepare_session, work_path
from farewatch.sources.price_table import PriceTable, read_prices
from farewatch.sources.tables import read_table, table_path

SERIES = ["origin", "destination", "departureTime"]


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "stored_prices")


def _reduced_by_series(stored: DataFrame) -> DataFrame:
    """The reduced table, hash-partitioned by series (route and departure).

    A series is a subset of the KEY, so one shuffle on the series serves both
    the per-KEY reduction and the per-series windows that follow; a series
    holds at most one row per window, so no partition outgrows time.
    """
    return ops.reduce_prices(stored.repartition(*SERIES))


def _incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Priced quotes with ``ts`` moved to the start of their 1-minute window."""
    return windowed(read_table(spark, folder, "fare_quotes"), "1 minute")


def _table(spark: SparkSession, folder: str, name: str) -> PriceTable:
    """A fresh writable price table that starts from the stored price files."""
    prepare_session(spark)
    return PriceTable.create(spark, work_path(spark, name), [table_path(folder, "stored_prices")])


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The kept table as it stands: one row per KEY after the keep-lowest reduction."""
    prepare_session(spark)
    return read_prices(spark, table_path(folder, "stored_prices"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """KEYs stored more than once; ``distinct_rows`` = 1 means exact copies."""
    return ops.duplicate_keys(_stored(spark, folder))


def export_price_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per KEY, written as JSON lines and read back."""
    from farewatch.sources.documents import read_documents, write_documents

    docs = ops.price_documents(ops.reduce_prices(_stored(spark, folder)))
    out = work_path(spark, "price_documents")
    write_documents(docs, out)
    written = read_documents(spark, out)
    fields = F.from_json("doc", "ts string, origin string, destination string, departureTime string")

    def clock(c):
        return F.when(c.rlike(CLOCK_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")))

    parsed = written.select(fields.alias("k"), "doc")
    return parsed.select(
        clock(F.col("k.ts")).alias("ts"),
        F.col("k.origin").alias("origin"),
        F.col("k.destination").alias("destination"),
        clock(F.col("k.departureTime")).alias("departureTime"),
        "doc",
    )


def compact_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the table as one row per KEY and return the rewritten rows."""
    table = _table(spark, folder, "compact_price_table")
    table.compact()
    return table.raw()


def price_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept window's price next to the previous window's, per route and departure."""
    reduced = _reduced_by_series(_stored(spark, folder))
    w = Window.partitionBy(*SERIES).orderBy("ts")
    prev = reduced.select(
        "ts", *SERIES, "amount",
        F.lag("ts").over(w).alias("prev_ts"),
        F.lag("amount").over(w).alias("prev_amount"),
    )
    return prev.select(
        "ts", "origin", "destination", "departureTime", "amount", "prev_ts", "prev_amount",
        (F.col("amount") - F.col("prev_amount")).alias("change"),
    )


def new_low_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose kept price is below every earlier kept price of the departure."""
    reduced = _reduced_by_series(_stored(spark, folder))
    w = Window.partitionBy(*SERIES).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    low = reduced.select("*", F.min("amount").over(w).alias("previous_low"))
    return low.where(F.col("amount") < F.col("previous_low")).select(
        "ts", "origin", "destination", "departureTime", "flightNumber", "amount", "previous_low"
    )


def _latest(stored: DataFrame) -> DataFrame:
    """The latest window's kept price per series.

    One aggregate, combined before its shuffle, picks the latest window and in
    it the lowest amount, then the lowest flight number.
    """
    newest = F.struct((-F.unix_micros("ts")).alias("age"), "amount", "flightNumber", "ts")
    best = stored.where(F.col("amount").isNotNull()).groupBy(*SERIES).agg(F.min(newest).alias("b"))
    return best.select(*SERIES, "b.ts", "b.flightNumber", "b.amount")


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent kept price of each route and departure."""
    return _latest(_stored(spark, folder)).select(
        "origin", "destination", "departureTime", "ts", "flightNumber", "amount"
    )


def cheapest_departure_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and travel day, the departure with the lowest current price."""
    latest = _latest(_stored(spark, folder)).where(F.col("departureTime").isNotNull())
    best = latest.groupBy("origin", "destination", F.to_date("departureTime").alias("travel_day")).agg(
        F.min(F.struct("amount", "departureTime", "flightNumber")).alias("b")
    )
    return best.select("origin", "destination", "travel_day", "b.amount", "b.departureTime", "b.flightNumber")


def route_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and day of the kept windows: how much the kept price moves.

    Over the reduced table (one row per KEY), per origin, destination and
    UTC date of the window start: kept windows, least, greatest and mean
    amount, and the sample standard deviation (null for a single window).
    Flags unstable routes on the price board.
    """
    reduced = ops.reduce_prices(_stored(spark, folder))
    return reduced.groupBy("origin", "destination", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("stddev"),
    )


def merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Per incoming KEY: insert, lower, or keep the stored price."""
    acts = ops.merge_actions(_stored(spark, folder), _incoming(spark, folder))
    return acts.select(*KEY, "action", "amount", "stored_amount")


def new_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming cheapest prices whose KEY is not yet kept."""
    acts = ops.merge_actions(_stored(spark, folder), _incoming(spark, folder))
    return acts.where(F.col("action") == "insert").select(*MINIMUM_COLUMNS)


def lower_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming cheapest prices strictly below the kept price of their KEY."""
    acts = ops.merge_actions(_stored(spark, folder), _incoming(spark, folder))
    return acts.where(F.col("action") == "lower").select(*MINIMUM_COLUMNS, "stored_amount")


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The rows one merge appends: new KEYs and strictly lower prices."""
    return ops.price_changes(_stored(spark, folder), _incoming(spark, folder))


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incoming prices into a copy-free table built on the stored
    files and return the whole table after the merge."""
    table = _table(spark, folder, "upsert_prices")
    table.upsert(_incoming(spark, folder))
    return table.read()


def null_key_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Keep-lowest merge of the KEYs whose departure time is unknown (null = null)."""
    unknown = F.col("departureTime").isNull()
    return ops.merge_lowest(
        _stored(spark, folder).where(unknown), _incoming(spark, folder).where(unknown)
    )


def daily_merge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the quotes one observation day at a time and count what each merge did.

    The KEY holds the window start, so a day's merge touches only that day's
    KEYs and days are independent: all days are merged in one aggregation,
    the changes are written once partitioned by date, and one table version
    is committed per day in ascending order, so the table after each day can
    be read back.  The counts per day come from the merge actions.
    """
    table = _table(spark, folder, "daily_merge_report")
    acts = table.actions(_incoming(spark, folder))
    out = work_path(spark, "daily_merge_actions")
    acts.write.parquet(out)
    written = spark.read.parquet(out)
    table.append_by_day(written.where(F.col("action") != "keep").select(*MINIMUM_COLUMNS))
    return written.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "lower").alias("lowered"),
        F.count_if(F.col("action") == "keep").alias("kept"),
    )


def backfill_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all messages, take 1-minute minima per flight and merge the
    cheapest flight per KEY into the kept table; returns the merged table.

    Messages are read with the fixed topic schema; the table only gains new
    or strictly lower prices, so a second run appends nothing.
    """
    table = _table(spark, folder, "backfill_prices")
    messages = read_table(spark, folder, "fare_messages", TOPIC_SCHEMA)
    table.upsert(windowed(parse_fares(messages), "1 minute"))
    table.compact()  # the kept rows too are then partitioned by date
    return table.raw()


# Expected results in DuckDB SQL over the same tables (views named as the
# tables).  ``stored`` and ``incoming`` are each reduced to one row per KEY.
_REDUCED_SQL = """
WITH s0 AS (
  SELECT timezone('UTC', ts) AS ts, origin, destination, flightNumber,
         timezone('UTC', departureTime) AS departureTime, amount
  FROM stored_prices WHERE amount IS NOT NULL
), stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, origin, destination, departureTime
                                 ORDER BY amount, flightNumber NULLS FIRST) AS rn FROM s0) WHERE rn = 1
), i0 AS (
  SELECT time_bucket(INTERVAL '1 minute', timezone('UTC', ts), TIMESTAMP '1970-01-01') AS ts,
         origin, destination, flightNumber, timezone('UTC', departureTime) AS departureTime, amount
  FROM fare_quotes WHERE ts IS NOT NULL AND amount IS NOT NULL
), incoming AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, origin, destination, departureTime
                                 ORDER BY amount, flightNumber NULLS FIRST) AS rn FROM i0) WHERE rn = 1
), actions AS (
  SELECT i.ts, i.origin, i.destination, i.departureTime, i.flightNumber, i.amount, s.amount AS stored_amount,
         CASE WHEN s.amount IS NULL THEN 'insert' WHEN s.amount > i.amount THEN 'lower' ELSE 'keep' END AS action
  FROM incoming i LEFT JOIN stored s
    ON i.ts = s.ts AND i.origin IS NOT DISTINCT FROM s.origin AND i.destination IS NOT DISTINCT FROM s.destination
   AND i.departureTime IS NOT DISTINCT FROM s.departureTime
), merged AS (
  SELECT coalesce(s.ts, i.ts) AS ts, coalesce(s.origin, i.origin) AS origin,
         coalesce(s.destination, i.destination) AS destination,
         CASE WHEN s.ts IS NULL OR i.amount < s.amount THEN i.flightNumber ELSE s.flightNumber END AS flightNumber,
         CASE WHEN s.ts IS NULL THEN i.departureTime ELSE s.departureTime END AS departureTime,
         CASE WHEN s.ts IS NULL OR i.amount < s.amount THEN i.amount ELSE s.amount END AS amount
  FROM stored s FULL OUTER JOIN incoming i
    ON i.ts = s.ts AND i.origin IS NOT DISTINCT FROM s.origin AND i.destination IS NOT DISTINCT FROM s.destination
   AND i.departureTime IS NOT DISTINCT FROM s.departureTime
)
"""

CURRENT_PRICES_SQL = _REDUCED_SQL + "SELECT ts, origin, destination, flightNumber, departureTime, amount FROM stored"
COMPACT_PRICE_TABLE_SQL = CURRENT_PRICES_SQL
MERGE_ACTIONS_SQL = _REDUCED_SQL + "SELECT ts, origin, destination, departureTime, action, amount, stored_amount FROM actions"
NEW_PRICES_SQL = _REDUCED_SQL + (
    "SELECT ts, origin, destination, flightNumber, departureTime, amount FROM actions WHERE action = 'insert'"
)
LOWER_PRICES_SQL = _REDUCED_SQL + (
    "SELECT ts, origin, destination, flightNumber, departureTime, amount, stored_amount FROM actions WHERE action = 'lower'"
)
PRICE_CHANGES_SQL = _REDUCED_SQL + (
    "SELECT ts, origin, destination, flightNumber, departureTime, amount, action AS change FROM actions WHERE action <> 'keep'"
)
UPSERT_PRICES_SQL = _REDUCED_SQL + "SELECT ts, origin, destination, flightNumber, departureTime, amount FROM merged"
NULL_KEY_MERGE_SQL = _REDUCED_SQL + (
    "SELECT ts, origin, destination, flightNumber, departureTime, amount FROM merged WHERE departureTime IS NULL"
)
DAILY_MERGE_REPORT_SQL = _REDUCED_SQL + """
SELECT CAST(ts AS DATE) AS day, count(*) FILTER (WHERE action = 'insert') AS inserted,
       count(*) FILTER (WHERE action = 'lower') AS lowered, count(*) FILTER (WHERE action = 'keep') AS kept
FROM actions GROUP BY 1
"""
PRICE_HISTORY_CHANGES_SQL = _REDUCED_SQL + """
SELECT ts, origin, destination, departureTime, amount,
       lag(ts) OVER w AS prev_ts, lag(amount) OVER w AS prev_amount, amount - lag(amount) OVER w AS change
FROM stored
WINDOW w AS (PARTITION BY origin, destination, departureTime ORDER BY ts)
"""
NEW_LOW_ALERTS_SQL = _REDUCED_SQL + """
SELECT * FROM (
  SELECT ts, origin, destination, departureTime, flightNumber, amount,
         min(amount) OVER (PARTITION BY origin, destination, departureTime ORDER BY ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
  FROM stored) WHERE amount < previous_low
"""
LATEST_PRICES_SQL = _REDUCED_SQL + """
SELECT origin, destination, departureTime, ts, flightNumber, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY origin, destination, departureTime ORDER BY ts DESC) AS rn FROM stored)
WHERE rn = 1
"""
CHEAPEST_DEPARTURE_PER_DAY_SQL = _REDUCED_SQL + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, destination, departureTime ORDER BY ts DESC) AS rn FROM stored)
  WHERE rn = 1 AND departureTime IS NOT NULL
)
SELECT origin, destination, travel_day, amount, departureTime, flightNumber FROM (
  SELECT *, CAST(departureTime AS DATE) AS travel_day,
         row_number() OVER (PARTITION BY origin, destination, CAST(departureTime AS DATE)
                            ORDER BY amount, departureTime, flightNumber NULLS FIRST) AS rn2
  FROM latest) WHERE rn2 = 1
"""
ROUTE_PRICE_VOLATILITY_SQL = _REDUCED_SQL + """
SELECT origin, destination, CAST(ts AS DATE) AS day, count(*) AS windows, min(amount) AS low,
       max(amount) AS high, avg(amount) AS mean, stddev_samp(amount) AS stddev
FROM stored GROUP BY ALL
"""
DUPLICATE_KEYS_SQL = """
SELECT timezone('UTC', ts) AS ts, origin, destination, timezone('UTC', departureTime) AS departureTime,
       count(*) AS rows, count(DISTINCT {'f': flightNumber, 'a': amount}) AS distinct_rows
FROM stored_prices GROUP BY ALL HAVING count(*) > 1
"""

# Backfill: the message flattening rule plus the keep-lowest merge with stored rows.
BACKFILL_PRICES_SQL = FARE_ROWS_CTE_SQL + """
, u AS (
  SELECT time_bucket(INTERVAL '1 minute', ts, TIMESTAMP '1970-01-01') AS ts, origin, destination, flightNumber,
         departureTime, amount, 1 AS side
  FROM fares WHERE ts IS NOT NULL AND amount IS NOT NULL
  UNION ALL
  SELECT timezone('UTC', ts), origin, destination, flightNumber, timezone('UTC', departureTime), amount, 0
  FROM stored_prices WHERE amount IS NOT NULL
)
SELECT ts, origin, destination, flightNumber, departureTime, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, origin, destination, departureTime
                               ORDER BY amount, side, flightNumber NULLS FIRST) AS rn FROM u) WHERE rn = 1
"""
