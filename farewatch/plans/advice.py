"""Jobs that advise travellers: when to buy, which trip is cheapest, where fares are heading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.operators.forecast import daily_lows, forecast_lows
from farewatch.operators.prices import savings_by_waiting
from farewatch.operators.trips import cheapest_trips
from farewatch.plans.prices import _REDUCED_SQL, latest_prices
from farewatch.session import prepare_session
from farewatch.sources.tables import read_table

#: Fares quoted before this moment are what forecasts learn from.
FORECAST_FROM = "2026-03-23"


def buy_or_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Per route and days before departure: how often the price fell later, and the mean saving."""
    prepare_session(spark)
    return savings_by_waiting(read_table(spark, folder, "stored_prices"))


def cheapest_plan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per search plan and pair of airports: the cheapest trip around the dates it asks for."""
    current = latest_prices(spark, folder).where(F.col("departureTime").isNotNull())
    return cheapest_trips(read_table(spark, folder, "search_plans"), current)


def forecast_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual lowest fare of each departure on each day from FORECAST_FROM on."""
    prepare_session(spark)
    quotes = read_table(spark, folder, "fare_quotes").select("ts", "origin", "destination", "departureTime", "amount")
    start = F.lit(FORECAST_FROM).cast("timestamp")
    future = daily_lows(quotes.where(F.col("ts") >= start)).withColumnRenamed("low", "actual")
    forecast = forecast_lows(daily_lows(quotes.where(F.col("ts") < start)), future)
    return forecast.select("origin", "destination", "departureTime", "day", "predicted", "actual")


# Expected results in DuckDB SQL over the same tables.
BUY_OR_WAIT_SQL = _REDUCED_SQL + """
, later AS (
  SELECT *, min(amount) OVER (PARTITION BY origin, destination, departureTime ORDER BY ts
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS low
  FROM stored WHERE departureTime > ts
)
SELECT origin, destination, CAST(floor(epoch(departureTime - ts) / 86400) AS INTEGER) AS lead_days, count(*) AS prices,
       count(*) FILTER (WHERE low < amount) AS fell, avg(CASE WHEN low < amount THEN amount - low ELSE 0 END) AS mean_saving
FROM later WHERE low IS NOT NULL GROUP BY ALL
"""

CHEAPEST_PLAN_TRIPS_SQL = _REDUCED_SQL + """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, destination, departureTime ORDER BY ts DESC) AS rn
    FROM stored WHERE departureTime IS NOT NULL) WHERE rn = 1
), crossed AS (
  SELECT plan_id, unnest(origins) AS o, destinations, coalesce(date_out, '2020-07-01') AS date_out,
         coalesce(date_in, '2020-07-17') AS date_in, coalesce(round_trip, 'true') <> 'false' AS returns
  FROM search_plans
), pairs AS (
  SELECT DISTINCT plan_id, upper(trim(o)) AS origin, upper(trim(d)) AS destination, returns,
         CASE WHEN regexp_full_match(date_out, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(date_out, '%Y-%m-%d') AS DATE) END AS day_out,
         CASE WHEN regexp_full_match(date_in, '\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(date_in, '%Y-%m-%d') AS DATE) END AS day_in
  FROM (SELECT * EXCLUDE (destinations), unnest(destinations) AS d FROM crossed)
), outward AS (
  SELECT p.*, l.departureTime, l.flightNumber, l.amount FROM pairs p JOIN latest l USING (origin, destination)
  WHERE abs(date_diff('day', day_out, CAST(l.departureTime AS DATE))) <= 2
), trips AS (
  SELECT o.plan_id, o.origin, o.destination, o.departureTime, o.flightNumber, r.departureTime AS returnTime,
         r.flightNumber AS returnFlightNumber, round(o.amount + r.amount, 2) AS amount
  FROM outward o JOIN latest r ON r.origin = o.destination AND r.destination = o.origin
   AND abs(date_diff('day', o.day_in, CAST(r.departureTime AS DATE))) <= 2 AND r.departureTime > o.departureTime
  WHERE o.returns
  UNION ALL
  SELECT plan_id, origin, destination, departureTime, flightNumber, NULL, NULL, round(amount, 2) FROM outward WHERE NOT returns
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY plan_id, origin, destination ORDER BY amount, departureTime, returnTime) AS rn
  FROM trips) WHERE rn = 1
"""
