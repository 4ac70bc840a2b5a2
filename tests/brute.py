"""Brute-force, single-process versions of the JSON and stream jobs, written
directly from their rules with the standard json module.  Tests compare the
Spark jobs against them on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

CLOCK = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")


def clock(text):
    if not isinstance(text, str) or not CLOCK.match(text):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def text_of(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def as_list(v):
    return v if isinstance(v, list) else None


def as_obj(v):
    return v if isinstance(v, dict) else None


def decode(value):
    """The JSON object in a record value, or None."""
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray)):
        value = bytes(value).decode("utf-8", errors="replace")
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def flatten(doc):
    """Fare rows (7-tuples) of a common message dict."""
    rows = []
    if doc is None:
        return rows
    ts = clock(doc.get("ts"))
    for trip in as_list(doc.get("trips")) or []:
        trip = as_obj(trip) or {}
        for date in as_list(trip.get("dates")) or []:
            date = as_obj(date) or {}
            for flight in as_list(date.get("flights")) or []:
                flight = as_obj(flight) or {}
                times = as_list(flight.get("time")) or []
                dep = clock(times[0]) if len(times) > 0 else None
                arr = clock(times[1]) if len(times) > 1 else None
                for fare in as_list(flight.get("fares")) or []:
                    fare = as_obj(fare) or {}
                    rows.append(
                        (
                            ts,
                            text_of(trip.get("origin")),
                            text_of(trip.get("destination")),
                            text_of(flight.get("flight_number")),
                            dep,
                            arr,
                            number(fare.get("amount")),
                        )
                    )
    return rows


def message_counts(doc):
    trips = as_list(doc.get("trips")) or []
    dates = [d for t in trips for d in (as_list((as_obj(t) or {}).get("dates")) or [])]
    flights = [f for d in dates for f in (as_list((as_obj(d) or {}).get("flights")) or [])]
    fares = sum(len(as_list((as_obj(f) or {}).get("fares")) or []) for f in flights)
    return len(trips), len(dates), len(flights), fares


def quarantine_reason(value):
    if value is None:
        return "empty"
    doc = decode(value)
    if doc is None:
        return "not_json"
    flights = [
        as_obj(f) or {}
        for t in (as_list(doc.get("trips")) or [])
        for d in (as_list((as_obj(t) or {}).get("dates")) or [])
        for f in (as_list((as_obj(d) or {}).get("flights")) or [])
    ]
    if not any(as_list(f.get("fares")) for f in flights):
        return "no_fares"
    if clock(doc.get("ts")) is None:
        return "bad_ts"
    for f in flights:
        fares = as_list(f.get("fares")) or []
        times = as_list(f.get("time")) or []
        if fares and (not times or clock(times[0]) is None):
            return "bad_fare"
        if any(number((as_obj(x) or {}).get("amount")) is None for x in fares):
            return "bad_fare"
    return None


def normalize_body(body):
    """Common message dict of a provider body, or None when it is not an object."""
    doc = decode(body)
    if doc is None:
        return None
    trips = as_list(doc.get("trips"))

    def flight(f):
        fares = as_list(f["regularFare"].get("fares")) if isinstance(f.get("regularFare"), dict) else None
        return {
            "fares": None if fares is None else [None if x is None else {"amount": number((as_obj(x) or {}).get("amount"))} for x in fares],
            "flight_number": text_of(f.get("flightNumber")),
            "time": as_list(f.get("timeUTC")),
        }

    def date(d):
        if d is None:
            return None
        flights = as_list(d.get("flights"))
        return {
            "date_out": text_of(d.get("dateOut")),
            "flights": None
            if flights is None
            else [flight(f) for f in flights if isinstance(f, dict) and isinstance(f.get("regularFare"), dict)],
        }

    def trip(t):
        if t is None:
            return None
        dates = as_list(t.get("dates"))
        return {
            "origin": text_of(t.get("origin")),
            "destination": text_of(t.get("destination")),
            "dates": None if dates is None else [date(d) for d in dates],
        }

    return {"trips": None if trips is None else [trip(t) for t in trips], "ts": text_of(doc.get("serverTimeUTC"))}


def watermark_run(units, window_s=60, delay_s=30):
    """Replay units (each a list of fares as dicts with 'ts') one per micro-batch.

    Returns (accepted, late, emitted_window_ends_limit): accepted and late are
    lists of (unit_index, fare); a window is emitted when its end is <= the
    returned limit.
    """
    best = None
    prev_best = None  # latest ts among units before the previous one
    accepted, late = [], []
    for k, fares in enumerate(units):
        threshold = None if prev_best is None else prev_best - dt.timedelta(seconds=delay_s)
        for fare in fares:
            ts = fare["ts"]
            if ts is None:
                continue
            start = window_start(ts, window_s)
            end = start + dt.timedelta(seconds=window_s)
            if threshold is not None and end <= threshold:
                late.append((k, fare))
            else:
                accepted.append((k, fare))
        prev_best = best
        stamps = [f["ts"] for f in fares if f["ts"] is not None]
        if stamps:
            best = max(stamps) if best is None else max(best, max(stamps))
    limit = None if best is None else best - dt.timedelta(seconds=delay_s)
    return accepted, late, limit


def window_start(ts, window_s=60):
    epoch = dt.datetime(1970, 1, 1)
    secs = int((ts - epoch).total_seconds())
    return epoch + dt.timedelta(seconds=secs - secs % window_s)


def digest(value):
    return hashlib.sha256(bytes(value)).hexdigest()
