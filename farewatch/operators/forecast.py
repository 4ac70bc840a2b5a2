"""Forecast the lowest fare of a departure on days to come.

The logarithm of a day's lowest fare is modelled as a level of its route, a curve over
the days before departure that all routes share, and what the departure itself was
above or below both so far. Level and curve are fitted in turns, each as the mean of
what the other leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.session import written

ROUTE = ["origin", "destination"]
DEPARTURE = [*ROUTE, "departureTime"]
#: The curve is flat beyond this many days before departure.
LONGEST_LEAD = 120
#: A departure's own level counts as if this many more days had been on the route's.
CAUTION = 1.0


def _lead(day: str) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(LONGEST_LEAD), F.date_diff(F.to_date("departureTime"), day))).alias("lead")


def daily_lows(fares: DataFrame) -> DataFrame:
    """The lowest fare of each departure on each UTC day it was quoted: (departure, day, low)."""
    known = fares.where(F.col("ts").isNotNull() & F.col("departureTime").isNotNull() & F.col("amount").isNotNull())
    return known.groupBy(*DEPARTURE, F.to_date("ts").alias("day")).agg(F.min("amount").alias("low"))


def forecast_lows(past: DataFrame, wanted: DataFrame, turns: int = 3) -> DataFrame:
    """``wanted`` (departure, day) with ``predicted``, learned from the ``past`` daily lows.

    Routes without a past take the mean level of all routes. Forecasts are above 0.
    """
    lows = written(past.where(F.col("low") > 0).select(*DEPARTURE, "day", _lead("day"), F.log("low").alias("log_low")), "daily-lows")
    curve = lows.select("lead").distinct().withColumn("curve", F.lit(0.0))
    for _ in range(turns):
        # The curve has LONGEST_LEAD + 1 rows at most.
        levels = lows.join(F.broadcast(curve), "lead").groupBy(*ROUTE).agg(F.avg(F.col("log_low") - F.col("curve")).alias("level"))
        curve = written(lows.join(levels, ROUTE).groupBy("lead").agg(F.avg(F.col("log_low") - F.col("level")).alias("curve")), "lead-curve")
    levels = written(levels, "route-levels")
    left = lows.join(F.broadcast(curve), "lead").join(levels, ROUTE)
    own = left.groupBy(*DEPARTURE).agg(
        (F.sum(F.col("log_low") - F.col("curve") - F.col("level")) / (F.count("*") + CAUTION)).alias("own")
    )
    middle = levels.agg(F.avg("level")).first()[0] or 0.0
    known = wanted.select("*", _lead("day")).join(F.broadcast(curve), "lead", "left").join(levels, ROUTE, "left").join(own, DEPARTURE, "left")
    parts = F.coalesce("level", F.lit(middle)) + F.coalesce("curve", F.lit(0.0)) + F.coalesce("own", F.lit(0.0))
    return known.select(*wanted.columns, F.exp(parts).alias("predicted"))
