"""Reductions over flat fare rows.

All reductions are hash or sort aggregates with map-side partial aggregation,
so a hot flight or route is combined before the shuffle and never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.functions.clock import window_start
from farewatch.functions.schemas import KEY, MINIMUM_COLUMNS

GROUP = ["origin", "destination", "flightNumber", "departureTime"]


def window_min_fares(
    fares: DataFrame, duration: str = "1 minute", watermark: str | None = None
) -> DataFrame:
    """Each flight's lowest fare per departure in every tumbling window.

    One row per (window start, origin, destination, flightNumber,
    departureTime); ``amount`` is the least non-null amount (null when all
    are null); ``ts`` becomes the window start and ``arrivalTime`` is dropped.
    Null ``ts`` rows are ignored.  On a stream pass ``watermark`` (for example
    ``"30 seconds"``): each window is then emitted once, when it closes.
    """
    if watermark is not None:
        fares = fares.withWatermark("ts", watermark)
    grouped = fares.groupBy(F.window("ts", duration).alias("w"), *GROUP).agg(
        F.min("amount").alias("amount")
    )
    return grouped.select(F.col("w.start").alias("ts"), *GROUP, "amount")


def cheapest(ordering: list[Column]) -> Column:
    """Aggregate picking the row that is least by ``ordering`` (arg-min)."""
    return F.min(F.struct(*ordering))


def cheapest_per_key(minima: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Arg-min per price-table KEY: least amount, ties to the lowest flightNumber.

    Null amounts are dropped first; a null departureTime is one key value.
    """
    key = key or KEY
    best = (
        minima.where(F.col("amount").isNotNull())
        .groupBy(*key)
        .agg(cheapest([F.col("amount"), F.col("flightNumber")]).alias("b"))
    )
    return best.select(*key, F.col("b.flightNumber").alias("flightNumber"), F.col("b.amount").alias("amount")).select(
        *MINIMUM_COLUMNS
    )


def windowed(fares: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Priced fares with ``ts`` moved to the start of its window."""
    return fares.where(F.col("ts").isNotNull() & F.col("amount").isNotNull()).select(
        window_start(F.col("ts"), duration).alias("ts"),
        "origin",
        "destination",
        "flightNumber",
        "departureTime",
        "amount",
    )


def cheapest_per_departure(fares: DataFrame, duration: str = "1 minute") -> DataFrame:
    """The row the price table keeps: per window, route and departure, the
    cheapest flight (ties to the lowest flight number)."""
    return cheapest_per_key(windowed(fares, duration))
