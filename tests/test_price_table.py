"""The keep-lowest price table: merge rules, replays, null keys, compaction."""

from __future__ import annotations

import datetime as dt

import pytest

from farewatch.functions.schemas import FARE_ROW_SCHEMA, PRICE_SCHEMA
from farewatch.operators.fares import window_min_fares
from farewatch.operators.prices import merge_lowest, price_changes

# Routes, flights and prices below are made up for the test.
W0 = dt.datetime(2026, 3, 5, 10, 0)
W1 = dt.datetime(2026, 3, 5, 10, 1)
DEP = dt.datetime(2026, 8, 19, 18, 15)


def _rows(spark, rows):
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def _state(table):
    return {(r["ts"], r["departureTime"]): (r["flightNumber"], r["amount"]) for r in table.read().collect()}


def test_changes_then_reduce_equals_merge(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_prices.parquet")
    quotes = spark.read.parquet(f"{sf001}/fare_quotes.parquet")
    incoming = window_min_fares(quotes, "1 minute")
    merged = {tuple(r) for r in merge_lowest(stored, incoming).collect()}
    changes = price_changes(stored, incoming).drop("change")
    from farewatch.operators.prices import reduce_prices

    appended = {tuple(r) for r in reduce_prices(stored.unionByName(changes)).collect()}
    assert appended == merged
    # A second merge of the same batch changes nothing.
    assert price_changes(stored.unionByName(changes), incoming).count() == 0


def test_window_edges(spark):
    rows = [
        (dt.datetime(2026, 3, 5, 10, 0, 0), "QAX", "QCZ", "ZZ 1", DEP, None, 30.0),
        (dt.datetime(2026, 3, 5, 10, 0, 59), "QAX", "QCZ", "ZZ 1", DEP, None, 20.0),
        (dt.datetime(2026, 3, 5, 10, 1, 0), "QAX", "QCZ", "ZZ 1", DEP, None, 25.0),
        (None, "QAX", "QCZ", "ZZ 1", DEP, None, 1.0),
        (dt.datetime(2026, 3, 5, 10, 1, 30), "QAX", "QCZ", "ZZ 2", None, None, None),
    ]
    got = {(r["ts"], r["flightNumber"]): r["amount"] for r in window_min_fares(spark.createDataFrame(rows, FARE_ROW_SCHEMA)).collect()}
    assert got == {(W0, "ZZ 1"): 20.0, (W1, "ZZ 1"): 25.0, (W1, "ZZ 2"): None}
