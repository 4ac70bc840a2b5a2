"""Fixed schemas of the message topic, the common message and the provider answer.

JSON is always parsed with these explicit schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Common message, as published to the message topic.
FARE_SCHEMA = T.StructType([T.StructField("amount", T.DoubleType())])
MESSAGE_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("fares", T.ArrayType(FARE_SCHEMA)),
        T.StructField("flight_number", T.StringType()),
        T.StructField("time", T.ArrayType(T.StringType())),
    ]
)
MESSAGE_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_out", T.StringType()),
        T.StructField("flights", T.ArrayType(MESSAGE_FLIGHT_SCHEMA)),
    ]
)
MESSAGE_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("dates", T.ArrayType(MESSAGE_DATE_SCHEMA)),
    ]
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("trips", T.ArrayType(MESSAGE_TRIP_SCHEMA)),
        T.StructField("ts", T.StringType()),
    ]
)

# The provider's availability answer: only the fields normalization reads.
PROVIDER_FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flightNumber", T.StringType()),
        T.StructField("timeUTC", T.ArrayType(T.StringType())),
        T.StructField(
            "regularFare",
            T.StructType([T.StructField("fares", T.ArrayType(FARE_SCHEMA))]),
        ),
    ]
)
PROVIDER_DATE_SCHEMA = T.StructType(
    [
        T.StructField("dateOut", T.StringType()),
        T.StructField("flights", T.ArrayType(PROVIDER_FLIGHT_SCHEMA)),
    ]
)
PROVIDER_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("dates", T.ArrayType(PROVIDER_DATE_SCHEMA)),
    ]
)
PROVIDER_SCHEMA = T.StructType(
    [
        T.StructField("serverTimeUTC", T.StringType()),
        T.StructField("trips", T.ArrayType(PROVIDER_TRIP_SCHEMA)),
    ]
)

# Records of the message topic, as a Kafka source or a saved topic dump gives them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Saved provider answers, one row per request sent.
RESPONSE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Flat fare rows and the price table.
FARE_COLUMNS = [
    "ts",
    "origin",
    "destination",
    "flightNumber",
    "departureTime",
    "arrivalTime",
    "amount",
]
FARE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("flightNumber", T.StringType()),
        T.StructField("departureTime", T.TimestampType()),
        T.StructField("arrivalTime", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
MINIMUM_COLUMNS = ["ts", "origin", "destination", "flightNumber", "departureTime", "amount"]
PRICE_SCHEMA = T.StructType([f for f in FARE_ROW_SCHEMA.fields if f.name != "arrivalTime"])

# Key of the price table: window start, route and departure (not the flight).
KEY = ["ts", "origin", "destination", "departureTime"]

# JSON reader options: only real JSON numbers become amounts ("NaN" text does not).
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}
