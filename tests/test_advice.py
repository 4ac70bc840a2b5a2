"""Advice for travellers: trips on hand-made flights, and forecasts on held-back days."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from farewatch.operators.trips import cheapest_trips
from farewatch.plans import advice


def test_trips_of_made_up_flights(spark):
    at = lambda day, hour=9: dt.datetime(2026, 5, day, hour)
    flights = [
        ("QAX", "QCZ", at(10), "ZZ 1", 50.0), ("QAX", "QCZ", at(12), "ZZ 2", 20.0), ("QAX", "QCZ", at(13), "ZZ 3", 1.0),
        ("QCZ", "QAX", at(11), "ZZ 4", 10.0), ("QCZ", "QAX", at(12), "ZZ 5", 1.0), ("QCZ", "QAX", at(14), "ZZ 6", 45.0),
    ]
    plans = [
        (1, ["qax ", "QAX"], ["QCZ"], "2026-05-10", "2026-05-12", None),
        (2, ["QAX"], ["QCZ", "QAX"], "2026-05-10", "2026-05-12", "false"),
        (3, ["QAX"], ["QCZ"], "2026-5-10", "2026-05-12", None),
        (4, ["QAX"], [], "2026-05-10", None, "false"),
    ]
    got = cheapest_trips(
        spark.createDataFrame(plans, "plan_id long, origins array<string>, destinations array<string>, date_out string, date_in string, round_trip string"),
        spark.createDataFrame(flights, "origin string, destination string, departureTime timestamp, flightNumber string, amount double"),
    )
    # The flight back at the moment of the flight out is too early for it.
    assert sorted(map(tuple, got.collect())) == [
        (1, "QAX", "QCZ", at(10), "ZZ 1", at(12), "ZZ 5", 51.0),
        (2, "QAX", "QCZ", at(12), "ZZ 2", None, None, 20.0),
    ]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecasts_beat_the_median_of_the_route(spark, data_dir, which):
    rows = advice.forecast_fares(spark, f"{data_dir}/{which}").toPandas()
    assert rows["predicted"].gt(0).all() and not rows.duplicated(["origin", "destination", "departureTime", "day"]).any()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    past = f"""SELECT * FROM read_parquet('{data_dir}/{which}/fare_quotes.parquet')
               WHERE ts < '2026-03-23' AND departureTime IS NOT NULL AND amount IS NOT NULL"""
    plain = con.execute(f"""
        SELECT avg(abs(actual - coalesce(m, (SELECT median(amount) FROM ({past})))))
        FROM rows LEFT JOIN (SELECT origin, destination, median(amount) AS m FROM ({past}) GROUP BY ALL) USING (origin, destination)
    """).fetchall()[0][0]
    assert (rows["predicted"] - rows["actual"]).abs().mean() < 0.6 * plain


def test_future_amounts_change_no_forecast(spark, data_dir, scratch):
    quotes = spark.read.parquet(f"{data_dir}/sf0.001/fare_quotes.parquet")
    future = F.col("ts") >= F.lit(advice.FORECAST_FROM).cast("timestamp")
    quotes.withColumn("amount", F.when(future, F.col("amount") * 7).otherwise(F.col("amount"))).write.parquet(f"{scratch}/fare_quotes.parquet")
    keys = ["origin", "destination", "departureTime", "day"]
    found = [
        {tuple(r[k] for k in keys): round(r["predicted"], 6) for r in advice.forecast_fares(spark, folder).collect()}
        for folder in (f"{data_dir}/sf0.001", scratch)
    ]
    assert found[0] == found[1] and found[0]
