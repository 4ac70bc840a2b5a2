"""Decode and flatten common-format messages.

A message is ``{"trips": [{origin, destination, dates: [{date_out,
flights: [{fares: [{amount}], flight_number, time: [departure, arrival]}]}]}],
"ts"}``.  Flattening walks the four array levels with ``inline``; a null or
empty array removes its parent, so records that are not JSON objects, or that
have no fares, yield no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.functions.clock import parse_clock
from farewatch.functions.jsontext import json_object, parse_objects
from farewatch.functions.schemas import FARE_COLUMNS, MESSAGE_SCHEMA


def message_text(value: Column) -> Column:
    """The record value as text; binary values are decoded as UTF-8."""
    return value.cast("string")


def decode_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each record's ``value`` with the fixed message schema.

    Returns ``keep`` columns plus ``msg`` (the parsed struct) and ``is_object``.
    Text that is not one JSON object gives null, never an error.
    """
    keep = keep or []
    return parse_objects(records, message_text(F.col("value")), MESSAGE_SCHEMA, keep, "msg", "is_object")


def flatten_message_struct(df: DataFrame, message: str, keep: list[str] | None = None) -> DataFrame:
    """Flatten a parsed common-message struct column to typed fare rows.

    ``ts``, ``departureTime`` (time element 1) and ``arrivalTime`` (element 2)
    are parsed from clock text and cut to seconds, else null; ``amount`` is the
    JSON number, else null.  ``date_out`` and unknown fields are ignored.
    ``keep`` names columns (such as ``msg_offset``) carried along.
    """
    keep = keep or []
    trips = df.select(*keep, F.col(message)["ts"].alias("ts_text"), F.inline(F.col(message)["trips"]))
    dates = trips.select(*keep, "ts_text", "origin", "destination", F.inline("dates"))
    flights = dates.select(*keep, "ts_text", "origin", "destination", F.inline("flights"))
    fares = flights.select(
        *keep,
        "ts_text",
        "origin",
        "destination",
        F.col("flight_number").alias("flightNumber"),
        F.try_element_at("time", F.lit(1)).alias("dep_text"),
        F.try_element_at("time", F.lit(2)).alias("arr_text"),
        F.inline("fares"),
    )
    return fares.select(
        *keep,
        parse_clock(F.col("ts_text")).alias("ts"),
        "origin",
        "destination",
        "flightNumber",
        parse_clock(F.col("dep_text")).alias("departureTime"),
        parse_clock(F.col("arr_text")).alias("arrivalTime"),
        F.col("amount").cast("double").alias("amount"),
    )


def flatten_fares(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per fare of every message record (the flat fare schema).

    A record that is null, not a JSON object, or lacks non-empty trips,
    dates, flights or fares arrays yields no rows.
    """
    keep = keep or []
    text = message_text(F.col("value"))
    parsed = records.select(*keep, json_object(text, MESSAGE_SCHEMA).alias("m"))
    return flatten_message_struct(parsed, "m", keep)


def has_fare(message: Column) -> Column:
    """True when some trips[].dates[].flights[].fares[] element exists."""

    def any_of(array: Column, predicate) -> Column:
        return F.coalesce(F.exists(array, predicate), F.lit(False))

    return any_of(
        message["trips"],
        lambda t: any_of(t["dates"], lambda d: any_of(d["flights"], lambda f: F.array_size(f["fares"]) > 0)),
    )


def parse_fares(records: DataFrame) -> DataFrame:
    """Flatten message records to the seven fare columns."""
    return flatten_fares(records).select(*FARE_COLUMNS)


def envelopes(records: DataFrame) -> DataFrame:
    """Per record: the clock text, the parsed clock and the number of trips."""
    decoded = decode_messages(records, ["msg_offset"])
    obj = F.col("is_object")
    return decoded.select(
        "msg_offset",
        F.when(obj, F.col("msg.ts")).alias("ts_text"),
        F.when(obj, parse_clock(F.col("msg.ts"))).alias("ts"),
        F.when(obj, F.array_size("msg.trips")).cast("int").alias("trip_count"),
    )


def flatten_trips(records: DataFrame) -> DataFrame:
    """One row per trip element, with its 1-based position and date count."""
    decoded = decode_messages(records, ["msg_offset"]).where("is_object")
    trips = decoded.select("msg_offset", F.posexplode("msg.trips").alias("p", "trip"))
    return trips.select(
        "msg_offset",
        (F.col("p") + 1).cast("int").alias("trip_pos"),
        F.col("trip.origin").alias("origin"),
        F.col("trip.destination").alias("destination"),
        F.array_size("trip.dates").cast("int").alias("date_count"),
    )


def flatten_dates(records: DataFrame) -> DataFrame:
    """One row per trip date, keeping dates without flights."""
    decoded = decode_messages(records, ["msg_offset"]).where("is_object")
    trips = decoded.select("msg_offset", F.posexplode("msg.trips").alias("tp", "trip"))
    dates = trips.select(
        "msg_offset", "tp", "trip.origin", "trip.destination",
        F.posexplode("trip.dates").alias("dp", "d"),
    )
    return dates.select(
        "msg_offset",
        (F.col("tp") + 1).cast("int").alias("trip_pos"),
        (F.col("dp") + 1).cast("int").alias("date_pos"),
        "origin",
        "destination",
        F.col("d.date_out").alias("date_out"),
        F.array_size("d.flights").cast("int").alias("flight_count"),
    )


def flight_times(records: DataFrame) -> DataFrame:
    """One row per flight with its parsed departure and arrival."""
    decoded = decode_messages(records, ["msg_offset"]).where("is_object")
    trips = decoded.select("msg_offset", F.posexplode("msg.trips").alias("tp", "trip"))
    dates = trips.select("msg_offset", "tp", F.posexplode("trip.dates").alias("dp", "d"))
    flights = dates.select("msg_offset", "tp", "dp", F.posexplode("d.flights").alias("fp", "f"))
    return flights.select(
        "msg_offset",
        (F.col("tp") + 1).cast("int").alias("trip_pos"),
        (F.col("dp") + 1).cast("int").alias("date_pos"),
        (F.col("fp") + 1).cast("int").alias("flight_pos"),
        F.col("f.flight_number").alias("flightNumber"),
        F.array_size("f.time").cast("int").alias("n_times"),
        parse_clock(F.try_element_at("f.time", F.lit(1))).alias("departureTime"),
        parse_clock(F.try_element_at("f.time", F.lit(2))).alias("arrivalTime"),
        F.array_size("f.fares").cast("int").alias("fare_count"),
    )


def _count(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0))


def _total(array: Column, per_element) -> Column:
    """Sum ``per_element`` over an array; 0 for a null array."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.aggregate(array, F.lit(0), lambda acc, x: acc + per_element(x)))


def count_dates(message: Column) -> Column:
    return _total(message["trips"], lambda t: _count(t["dates"]))


def count_flights(message: Column) -> Column:
    return _total(message["trips"], lambda t: _total(t["dates"], lambda d: _count(d["flights"])))


def count_fares(message: Column) -> Column:
    """Number of trips[].dates[].flights[].fares[] elements: the rows the
    message flattens to."""
    return _total(
        message["trips"],
        lambda t: _total(t["dates"], lambda d: _total(d["flights"], lambda f: _count(f["fares"]))),
    )


def element_counts(records: DataFrame) -> DataFrame:
    """Per JSON-object record: trips, dates, flights and fares, zeros included.

    Counted with nested ``aggregate`` inside each row, so no explode or shuffle
    is needed; ``fares`` equals the rows flattening gives the record.
    """
    decoded = decode_messages(records, ["msg_offset"]).where("is_object")
    m = F.col("msg")
    return decoded.select(
        "msg_offset",
        _count(m["trips"]).cast("int").alias("trips"),
        count_dates(m).cast("int").alias("dates"),
        count_flights(m).cast("int").alias("flights"),
        count_fares(m).cast("int").alias("fares"),
    )
