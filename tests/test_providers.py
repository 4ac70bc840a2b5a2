"""Provider normalization and collector jobs against brute-force versions."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from farewatch.operators.searches import OPTION_DEFAULTS
from farewatch.plans import providers as jobs
from tests import brute


def _responses(folder):
    return pq.read_table(f"{folder}/provider_responses.parquet").to_pylist()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_collect_messages(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    want = {}
    for r in _responses(folder):
        norm = brute.normalize_body(r["body"])
        if norm is not None:
            want[r["response_id"]] = norm
    got = {r["response_id"]: json.loads(r["value"]) for r in jobs.collect_messages(spark, folder).collect()}
    assert got == want
    published = jobs.publish_messages(spark, folder).collect()
    assert len(published) == len(want)
    assert all(r["key"] is None for r in published)
    assert {r["response_id"]: json.loads(bytes(r["value"])) for r in published} == want
    # Keys are written in the order trips, ts.
    assert all(bytes(r["value"]).startswith(b'{"trips":') for r in published)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_provider_fares_and_roundtrip(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    want = collections.Counter()
    for r in _responses(folder):
        for row in brute.flatten(brute.normalize_body(r["body"])):
            want[(r["response_id"],) + row] += 1
    got = collections.Counter(tuple(r) for r in jobs.provider_fares(spark, folder).collect())
    assert got == want
    no_id = collections.Counter()
    for k, n in want.items():
        no_id[k[1:]] += n
    assert collections.Counter(tuple(r) for r in jobs.publish_roundtrip(spark, folder).collect()) == no_id


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_envelopes_dates_unpriced(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    env = {r["response_id"]: r for r in jobs.response_envelopes(spark, folder).collect()}
    dates = {(r["response_id"], r["trip_pos"], r["date_pos"]): r for r in jobs.response_date_counts(spark, folder).collect()}
    unpriced = {
        (r["response_id"], r["trip_pos"], r["date_pos"], r["flight_pos"]): (r["flightNumber"], r["reason"])
        for r in jobs.unpriced_flights(spark, folder).collect()
    }
    want_dates, want_unpriced = {}, {}
    for r in _responses(folder):
        doc = brute.decode(r["body"])
        e = env[r["response_id"]]
        assert e["http_status"] == r["http_status"]
        assert e["parsed"] == (doc is not None)
        if doc is None:
            assert e["ts"] is None and e["trip_count"] is None
            continue
        assert e["ts"] == brute.text_of(doc.get("serverTimeUTC"))
        trips = doc.get("trips")
        assert e["trip_count"] == (len(trips) if isinstance(trips, list) else None)
        for tp, t in enumerate(trips or [], 1):
            for dp, d in enumerate((t or {}).get("dates") or [], 1):
                flights = (d or {}).get("flights") or []
                priced = [f for f in flights if isinstance(f.get("regularFare"), dict)]
                fares = sum(len(f["regularFare"].get("fares") or []) for f in priced)
                want_dates[(r["response_id"], tp, dp)] = (len(flights), len(priced), fares, (d or {}).get("dateOut"))
                for fp, f in enumerate(flights, 1):
                    if "regularFare" not in f:
                        want_unpriced[(r["response_id"], tp, dp, fp)] = (f.get("flightNumber"), "missing")
                    elif f["regularFare"] is None:
                        want_unpriced[(r["response_id"], tp, dp, fp)] = (f.get("flightNumber"), "null")
    assert {k: (v["flights"], v["priced_flights"], v["fares"], v["date_out"]) for k, v in dates.items()} == want_dates
    assert unpriced == want_unpriced


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_plan_searches(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    plans = pq.read_table(f"{folder}/search_plans.parquet").to_pylist()
    want = {}
    for p in plans:
        opt = {k: (p.get(k) if p.get(k) is not None else v) for k, v in OPTION_DEFAULTS.items()}
        for op, o in enumerate(p["origins"], 1):
            for dp, d in enumerate(p["destinations"], 1):
                url = (
                    f"{p['endpoint']}?ADT={opt['adults']}&CHD={opt['children']}&DateIn={opt['date_in']}"
                    f"&DateOut={opt['date_out']}&Destination={d}&Disc={opt['discount']}&INF={opt['infants']}"
                    f"&Origin={o}&RoundTrip={opt['round_trip']}&TEEN={opt['teens']}&FlexDaysIn=2&FlexDaysBeforeIn=2"
                    f"&FlexDaysOut=2&FlexDaysBeforeOut=2&ToUs=AGREED&IncludeConnectingFlights={opt['is_connected']}"
                )
                want[(p["plan_id"], op, dp)] = (o, d, opt["date_out"], opt["date_in"], url)
    got = {
        (r["plan_id"], r["origin_pos"], r["destination_pos"]): (r["origin"], r["destination"], r["date_out"], r["date_in"], r["url"])
        for r in jobs.plan_searches(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_plan_checks(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    plans = pq.read_table(f"{folder}/search_plans.parquet").to_pylist()
    responses = _responses(folder)
    iata = set(pq.read_table(f"{folder}/airports.parquet").column("iata").to_pylist())
    # unknown codes
    occ = collections.Counter()
    for p in plans:
        for c in p["origins"] + p["destinations"]:
            occ[("plan", c)] += 1
    for r in responses:
        doc = brute.decode(r["body"])
        for t in (doc or {}).get("trips") or []:
            if t is not None:
                occ[("response", t.get("origin"))] += 1
                occ[("response", t.get("destination"))] += 1
    want = {
        k: (n, k[1] is not None and k[1].strip().upper() in iata) for k, n in occ.items() if k[1] not in iata
    }
    got = {(r["source"], r["code"]): (r["occurrences"], r["normalized_known"]) for r in jobs.unknown_airport_codes(spark, folder).collect()}
    assert got == want
    # outcomes
    want_out = {p["plan_id"]: collections.Counter() for p in plans}
    for r in responses:
        doc = brute.decode(r["body"])
        if r["http_status"] is None:
            o = "no_answer"
        elif r["http_status"] != 200:
            o = "error"
        elif doc is None:
            o = "not_json"
        elif not doc.get("trips"):
            o = "no_trips"
        elif any(
            isinstance(f.get("regularFare"), dict)
            for t in doc["trips"] for d in (t or {}).get("dates") or [] for f in (d or {}).get("flights") or []
        ):
            o = "priced"
        else:
            o = "unpriced"
        want_out.setdefault(r["plan_id"], collections.Counter())[o] += 1
    for row in jobs.plan_response_outcomes(spark, folder).collect():
        c = want_out[row["plan_id"]]
        assert row["responses"] == sum(c.values())
        for o in jobs.OUTCOMES:
            assert row[o] == c[o]
    assert {r["plan_id"] for r in jobs.plan_response_outcomes(spark, folder).collect()} == {p["plan_id"] for p in plans}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_field_inventory(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    want = collections.Counter()

    def walk(node, prefix, out):
        if isinstance(node, dict):
            for k, v in node.items():
                p = f"{prefix}.{k}" if prefix else k
                while isinstance(v, list) and v and all(isinstance(x, list) for x in v):
                    p += "[]"
                    v = [y for x in v for y in x]
                if isinstance(v, list):
                    p += "[]"
                out.add(p)
                if isinstance(v, list):
                    for x in v:
                        walk(x, p, out)
                else:
                    walk(v, p, out)

    for r in _responses(folder):
        doc = brute.decode(r["body"])
        if doc is None:
            continue
        paths = set()
        walk(doc, "", paths)
        want.update(paths)
    got = {r["path"]: r["bodies"] for r in jobs.provider_field_inventory(spark, folder).collect()}
    assert got == dict(want)
    used = {r["path"] for r in jobs.provider_field_inventory(spark, folder).collect() if r["used"]}
    assert "trips[].dates[].flights[].regularFare.fares[].amount" in used
    assert "trips[].dates[].flights[].timeUTC[]" in used


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_route_coverage(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    norm = lambda c: None if c is None else c.strip().upper()
    pairs = {(p["plan_id"], norm(o), norm(d)) for p in pq.read_table(f"{folder}/search_plans.parquet").to_pylist()
             for o in p["origins"] for d in p["destinations"]}
    want = {k: [0, 0] for k in pairs}
    for r in _responses(folder):
        key = (r["plan_id"], norm(r["origin"]), norm(r["destination"]))
        if key not in want:
            continue
        want[key][0] += 1
        doc = brute.decode(r["body"])
        for t in (doc or {}).get("trips") or []:
            if t is None or norm(t.get("origin")) != key[1]:
                continue
            for d in t.get("dates") or []:
                for f in (d or {}).get("flights") or []:
                    if isinstance(f.get("regularFare"), dict):
                        want[key][1] += len(f["regularFare"].get("fares") or [])
    got = {(r["plan_id"], r["origin"], r["destination"]): [r["responses"], r["fares"]]
           for r in jobs.route_coverage(spark, folder).collect()}
    assert got == want
