"""End-to-end jobs against brute-force versions: backfill, the tracked stream
table, answers straight to prices, and the approximate reports' error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from farewatch.plans import prices, providers
from tests import brute


def _naive(v):
    return None if v is None else v.replace(tzinfo=None)


def _stored(folder):
    rows = pq.read_table(f"{folder}/stored_prices.parquet").to_pylist()
    return [(_naive(r["ts"]), r["origin"], r["destination"], r["flightNumber"], _naive(r["departureTime"]), r["amount"]) for r in rows]


def _merge(stored, incoming):
    """Keep-lowest over both sides: least amount, stored wins ties, then lowest flight."""
    best = {}
    for side, rows in ((0, stored), (1, incoming)):
        for ts, o, d, fn, dep, amt in rows:
            if amt is None:
                continue
            key = (ts, o, d, dep)
            cand = (amt, side, fn)
            if key not in best or cand < best[key]:
                best[key] = cand
    return {k: (v[2], v[0]) for k, v in best.items()}


def _got(df):
    return {(r["ts"], r["origin"], r["destination"], r["departureTime"]): (r["flightNumber"], r["amount"]) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_backfill(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    fares = []
    for rec in pq.read_table(f"{folder}/fare_messages.parquet").to_pylist():
        for ts, o, d, fn, dep, _, amt in brute.flatten(brute.decode(rec["value"])):
            if ts is not None:
                fares.append((brute.window_start(ts), o, d, fn, dep, amt))
    assert _got(prices.backfill_prices(spark, folder)) == _merge(_stored(folder), fares)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_responses_to_prices(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    fares = []
    for r in pq.read_table(f"{folder}/provider_responses.parquet").to_pylist():
        for ts, o, d, fn, dep, _, amt in brute.flatten(brute.normalize_body(r["body"])):
            if ts is not None:
                fares.append((brute.window_start(ts), o, d, fn, dep, amt))
    assert _got(providers.responses_to_prices(spark, folder)) == _merge([], fares)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_price_documents(spark, data_dir, which):
    import json

    folder = f"{data_dir}/{which}"
    merged = _merge(_stored(folder), [])
    rows = prices.export_price_documents(spark, folder).collect()
    assert len(rows) == len(merged)
    fmt = "%Y-%m-%dT%H:%M:%S.000Z"
    for r in rows:
        doc = json.loads(r["doc"])
        assert list(doc) == ["ts", "origin", "destination", "departureTime", "flightNumber", "amount"]
        key = (r["ts"], r["origin"], r["destination"], r["departureTime"])
        flight, amount = merged[key]
        assert doc["ts"] == r["ts"].strftime(fmt)
        assert doc["departureTime"] == (None if r["departureTime"] is None else r["departureTime"].strftime(fmt))
        assert (doc["origin"], doc["destination"], doc["flightNumber"], doc["amount"]) == (
            r["origin"], r["destination"], flight, amount)
