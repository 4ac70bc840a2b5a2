"""Search planning: every origin of a plan with every destination, options
defaulted, and the provider's availability URL rendered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defaults for search options left null in a plan.
OPTION_DEFAULTS = {
    "date_out": "2020-07-01",
    "date_in": "2020-07-17",
    "discount": "0",
    "round_trip": "true",
    "teens": "0",
    "adults": "1",
    "children": "0",
    "infants": "0",
    "is_connected": "false",
}

# Query-string layout of the availability request: (parameter, source column);
# a None source is a fixed value.
URL_PARAMETERS = [
    ("ADT", "adults"),
    ("CHD", "children"),
    ("DateIn", "date_in"),
    ("DateOut", "date_out"),
    ("Destination", "destination"),
    ("Disc", "discount"),
    ("INF", "infants"),
    ("Origin", "origin"),
    ("RoundTrip", "round_trip"),
    ("TEEN", "teens"),
]
URL_FIXED = "&FlexDaysIn=2&FlexDaysBeforeIn=2&FlexDaysOut=2&FlexDaysBeforeOut=2&ToUs=AGREED"


def with_defaults(plans: DataFrame) -> DataFrame:
    """Fill null search options with their defaults; absent columns are added."""
    cols = {}
    for name, default in OPTION_DEFAULTS.items():
        cols[name] = F.coalesce(F.col(name), F.lit(default)) if name in plans.columns else F.lit(default)
    return plans.withColumns(cols)


def request_url(endpoint: str = "endpoint") -> F.Column:
    """The availability URL; values are used as stored, without escaping."""
    parts = [F.col(endpoint), F.lit("?")]
    for i, (param, column) in enumerate(URL_PARAMETERS):
        parts += [F.lit(("&" if i else "") + param + "="), F.col(column)]
    parts += [F.lit(URL_FIXED + "&IncludeConnectingFlights="), F.col("is_connected")]
    return F.concat(*parts)


def plan_requests(plans: DataFrame) -> DataFrame:
    """One request per plan, origin element and destination element.

    Positions are 1-based; self pairs, repeated codes and empty lists are kept
    exactly as the lists say (an empty list yields no requests).  The crossing
    is within one plan row, so its output is the request list itself.
    """
    origins = plans.select("*", F.posexplode("origins").alias("op", "origin"))
    pairs = origins.select("*", F.posexplode("destinations").alias("dp", "destination"))
    filled = with_defaults(pairs)
    return filled.select(
        "plan_id",
        (F.col("op") + 1).cast("int").alias("origin_pos"),
        (F.col("dp") + 1).cast("int").alias("destination_pos"),
        "origin",
        "destination",
        "date_out",
        "date_in",
        request_url().alias("url"),
    )


def normalized_code(code) -> F.Column:
    """An airport code trimmed and upper-cased."""
    return F.upper(F.trim(code))
