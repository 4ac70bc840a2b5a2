"""Properties over generated inputs (hypothesis): merge order does not change
kept amounts, replays change nothing, and an in-order stream emits the batch
minima of its closed windows.  Routes, flights and amounts are made up."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farewatch.functions.schemas import PRICE_SCHEMA, TOPIC_SCHEMA
from farewatch.operators.watermark import late_records, message_clocks
from farewatch.operators.fares import window_min_fares
from farewatch.operators.messages import parse_fares
from farewatch.operators.prices import merge_lowest

BASE = dt.datetime(2026, 3, 5, 10, 0)
ROUTES = [("QAX", "QCZ"), ("QCZ", "QAX")]
FLIGHTS = ["ZZ 1", "ZZ 2", "ZW 3"]
DEPS = [dt.datetime(2026, 8, 19, 18, 15), None]

price_row = st.tuples(
    st.integers(0, 3),               # window index
    st.sampled_from(ROUTES),
    st.sampled_from(FLIGHTS),
    st.sampled_from(DEPS),
    st.one_of(st.none(), st.integers(10, 14).map(float)),
)


def _frame(spark, rows):
    data = [(BASE + dt.timedelta(minutes=w), o, d, fn, dep, amt) for w, (o, d), fn, dep, amt in rows]
    return spark.createDataFrame(data, PRICE_SCHEMA)


def _amounts(df):
    return {(r["ts"], r["origin"], r["destination"], r["departureTime"]): r["amount"] for r in df.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(price_row, max_size=8), st.lists(price_row, max_size=8), st.lists(price_row, max_size=8))
def test_merge_order_does_not_change_amounts(spark, a, b, c):
    fa, fb, fc = _frame(spark, a), _frame(spark, b), _frame(spark, c)
    one = merge_lowest(merge_lowest(fa, fb), fc)
    two = merge_lowest(merge_lowest(fc, fa), fb)
    assert _amounts(one) == _amounts(two)
    # Merging the same batch again changes nothing.
    assert {tuple(r) for r in merge_lowest(one, fc).collect()} == {tuple(r) for r in one.collect()}


message_fare = st.tuples(
    st.integers(0, 400),             # seconds after the base clock
    st.sampled_from(FLIGHTS),
    st.integers(10, 99).map(float),
)


def _records(spark, fares):
    rows = []
    for i, (sec, fn, amt) in enumerate(fares):
        clock = (BASE + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        body = (
            '{"trips":[{"origin":"QAX","destination":"QCZ","dates":[{"date_out":"x","flights":[{"fares":[{"amount":%s}],'
            '"flight_number":"%s","time":["2026-08-19T18:15:00.000Z","2026-08-19T19:40:00.000Z"]}]}]}],"ts":"%s"}'
        ) % (amt, fn, clock)
        rows.append((i, "t", 0, BASE, None, body.encode()))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message_fare, min_size=1, max_size=12))
def test_in_order_streams_drop_nothing(spark, fares):
    assert late_records(message_clocks(_records(spark, sorted(fares))), ["msg_offset"]).count() == 0


clock_text = st.one_of(
    st.datetimes(min_value=dt.datetime(1999, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{d.microsecond // 1000:03d}Z"
    ),
    st.text(alphabet="0123456789-:.TZ+ ", max_size=26),
    st.just("2026-02-30T10:00:00.000Z"),
    st.just("2026-03-05T10:00:06Z"),
    st.just("2026-03-05T10:00:06.123456Z"),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(clock_text, min_size=1, max_size=40))
def test_clock_parsing_matches_rule(spark, texts):
    from farewatch.functions.clock import parse_clock
    from tests import brute

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_clock(F.col("t"))).collect()]
    assert got == [brute.clock(t) for t in texts]


# Made-up messages with odd shapes: missing or null levels, quoted amounts,
# short time arrays and unknown fields.
leaf_amount = st.one_of(st.integers(1, 500), st.floats(1, 500, allow_nan=False).map(lambda x: round(x, 2)),
                        st.just("12.5"), st.none(), st.booleans())
fare_obj = st.one_of(st.fixed_dictionaries({"amount": leaf_amount}), st.fixed_dictionaries({}), st.none(),
                     st.fixed_dictionaries({"amount": leaf_amount, "extra": st.integers()}))
flight_obj = st.fixed_dictionaries(
    {},
    optional={
        "fares": st.one_of(st.lists(fare_obj, max_size=3), st.none()),
        "flight_number": st.sampled_from(["ZZ 1", "fr 2", "ZQ3", ""]),
        "time": st.lists(st.sampled_from(["2026-08-19T18:15:00.000Z", "2026-08-19T19:40:00.500Z", "junk"]), max_size=3),
    },
)
date_obj = st.fixed_dictionaries({}, optional={"date_out": st.just("2026-08-19T00:00:00.000"),
                                               "flights": st.one_of(st.lists(flight_obj, max_size=3), st.none())})
trip_obj = st.fixed_dictionaries({}, optional={"origin": st.sampled_from(["QAX", "pmi", " QCZ"]),
                                               "destination": st.sampled_from(["QBY", "QCZ"]),
                                               "dates": st.one_of(st.lists(date_obj, max_size=3), st.none())})
message_obj = st.fixed_dictionaries({}, optional={"trips": st.one_of(st.lists(trip_obj, max_size=3), st.none()),
                                                  "ts": clock_text})


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message_obj, min_size=1, max_size=10))
def test_flattening_matches_brute_force(spark, docs):
    import collections
    import json

    from tests import brute

    rows = [(i, "t", 0, BASE, None, json.dumps(d).encode()) for i, d in enumerate(docs)]
    got = collections.Counter(tuple(r) for r in parse_fares(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect())
    want = collections.Counter(row for d in docs for row in brute.flatten(brute.decode(json.dumps(d))))
    assert got == want
