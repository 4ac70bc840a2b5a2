"""The cheapest trip, out and back, around the travel dates of a search plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.searches import normalized_code, with_defaults

#: Days that a flight may depart before or after the date a plan asks for.
FLEX_DAYS = 2


def _date(text: Column) -> Column:
    """The date of ``yyyy-MM-dd`` text; null for any other text."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))


def _days_around(date: Column, back: bool) -> Column:
    days = F.sequence(F.date_sub(date, FLEX_DAYS), F.date_add(date, FLEX_DAYS))
    return F.transform(F.coalesce(days, F.array().cast("array<date>")), lambda day: F.struct(day.alias("day"), F.lit(back).alias("back")))


def cheapest_trips(plans: DataFrame, current: DataFrame) -> DataFrame:
    """The cheapest trip of every plan and pair of airports that has one.

    ``current`` has one row per route and departure. Each plan asks for the
    flights of ten days at most, so plans and prices meet in a join on route and day. For
    each flight out, the cheapest later flight back is a running minimum over the
    plan's flights, latest first; no two flights are paired up to be compared.
    Ties go to the earliest departure, then to the earliest return.
    """
    pairs = with_defaults(plans.select("plan_id", "date_out", "date_in", "round_trip", "origins", "destinations"))
    pairs = pairs.select("*", F.explode("origins").alias("o")).select("*", F.explode("destinations").alias("d"))
    trip = ["plan_id", "origin", "destination"]
    returns = F.col("round_trip") != "false"
    wanted = pairs.select(
        "plan_id", normalized_code(F.col("o")).alias("origin"), normalized_code(F.col("d")).alias("destination"),
        returns.alias("returns"), _date(F.col("date_out")).alias("date_out"), _date(F.col("date_in")).alias("date_in"),
    ).distinct()
    days = F.concat(_days_around(F.col("date_out"), False), F.when(F.col("returns"), _days_around(F.col("date_in"), True)).otherwise(F.array()))
    wanted = wanted.select(*trip, "returns", F.explode(days).alias("w")).select(*trip, "returns", "w.*")
    flown = [F.when(F.col("back"), F.col(a)).otherwise(F.col(b)) for a, b in (("destination", "origin"), ("origin", "destination"))]
    wanted = wanted.select("*", flown[0].alias("from"), flown[1].alias("to"))
    flights = current.select(
        F.col("origin").alias("from"), F.col("destination").alias("to"), F.to_date("departureTime").alias("day"),
        "departureTime", "flightNumber", "amount",
    )
    found = wanted.join(flights, ["from", "to", "day"])
    later = Window.partitionBy(*trip).orderBy(-F.unix_micros("departureTime")).rangeBetween(Window.unboundedPreceding, -1)
    home = F.min(F.when(F.col("back"), F.struct("amount", F.col("departureTime").alias("time"), "flightNumber"))).over(later)
    out = found.withColumn("home", home).where(~F.col("back") & (~F.col("returns") | F.col("home").isNotNull()))
    best = out.groupBy(*trip).agg(
        F.min(
            F.struct(
                F.round(F.col("amount") + F.coalesce("home.amount", F.lit(0.0)), 2).alias("amount"),
                "departureTime", F.col("home.time").alias("returnTime"), "flightNumber", F.col("home.flightNumber").alias("returnFlightNumber"),
            )
        ).alias("b")
    )
    return best.select(*trip, "b.departureTime", "b.flightNumber", "b.returnTime", "b.returnFlightNumber", "b.amount")
