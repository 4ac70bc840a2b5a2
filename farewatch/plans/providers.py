"""Jobs over search plans and saved provider answers (the collector side)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.functions.jsontext import parse_objects
from farewatch.functions.schemas import FARE_COLUMNS, RESPONSE_TABLE_SCHEMA
from farewatch.operators import providers as prov
from farewatch.operators.fares import cheapest_per_departure
from farewatch.operators.messages import parse_fares
from farewatch.operators.profile import field_inventory
from farewatch.operators.searches import normalized_code, plan_requests
from farewatch.operators.validate import answer_faults
from farewatch.session import prepare_session, work_path
from farewatch.sources.messages import as_records, read_messages, write_messages
from farewatch.sources.tables import read_table


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "provider_responses", RESPONSE_TABLE_SCHEMA)


def _plans(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "search_plans")


def plan_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Every search request of every plan, with the request URL."""
    return plan_requests(_plans(spark, folder))


def response_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Per answer: parsed or not, server clock text and number of trips."""
    parsed = prov.parse_bodies(_responses(spark, folder), keep=["response_id", "http_status"])
    obj = F.col("is_object")
    return parsed.select(
        "response_id",
        "http_status",
        obj.alias("parsed"),
        F.when(obj, F.col("body_obj.serverTimeUTC")).alias("ts"),
        F.when(obj, F.array_size("body_obj.trips")).cast("int").alias("trip_count"),
    )


def collect_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved answers normalized to common messages, one per usable answer.

    Bodies that are not JSON objects are written to a quarantine folder; the
    messages are written as topic records and returned as read back.
    """
    responses = _responses(spark, folder)
    base = work_path(spark, "collect_messages")
    # One pass writes both outputs: kind=message/ (topic records) and kind=quarantine/.
    prov.route_answers(responses).write.partitionBy("kind").parquet(base)
    back = read_messages(spark, base).where(F.col("kind") == "message")
    return back.select("response_id", F.col("value").cast("string").alias("value"))


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one unkeyed record per normalized message and read them back."""
    encoded = prov.encode_messages(prov.normalize_responses(_responses(spark, folder)))
    out = work_path(spark, "published_messages")
    write_messages(as_records(encoded, ["response_id"]), out)
    return read_messages(spark, out).select("response_id", "key", "value")


def publish_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize, encode, publish, read back and flatten: the fares must survive."""
    encoded = prov.encode_messages(prov.normalize_responses(_responses(spark, folder)))
    out = work_path(spark, "roundtrip_messages")
    write_messages(as_records(encoded, ["response_id"]), out)
    return parse_fares(read_messages(spark, out))


def provider_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Answers normalized and flattened straight to fare rows, with response_id."""
    return prov.provider_fares(_responses(spark, folder)).select("response_id", *FARE_COLUMNS)


def responses_to_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw answers to the cheapest flight per 1-minute window, route and departure."""
    return cheapest_per_departure(prov.provider_fares(_responses(spark, folder), keep=[]), "1 minute")


# Flights as maps, so a missing regularFare key and a JSON null can be told apart.
_FLIGHT_MAPS = T.StructType(
    [
        T.StructField(
            "trips",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("origin", T.StringType()),
                        T.StructField("destination", T.StringType()),
                        T.StructField(
                            "dates",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("dateOut", T.StringType()),
                                        T.StructField("flights", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def unpriced_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Provider flights dropped by normalization: no regularFare, or a null one."""
    parsed = parse_objects(_responses(spark, folder), F.col("body"), _FLIGHT_MAPS, ["response_id"], "b", "obj").where("obj")
    trips = parsed.select("response_id", F.posexplode("b.trips").alias("tp", "t"))
    dates = trips.select("response_id", "tp", F.posexplode("t.dates").alias("dp", "d"))
    flights = dates.select("response_id", "tp", "dp", F.posexplode("d.flights").alias("fp", "f"))
    reason = F.when(~F.map_contains_key("f", "regularFare"), F.lit("missing")).when(
        F.col("f")["regularFare"].isNull(), F.lit("null")
    )
    return flights.where(F.col("f").isNotNull()).select(
        "response_id",
        (F.col("tp") + 1).cast("int").alias("trip_pos"),
        (F.col("dp") + 1).cast("int").alias("date_pos"),
        (F.col("fp") + 1).cast("int").alias("flight_pos"),
        F.col("f")["flightNumber"].alias("flightNumber"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def response_date_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per answer, trip and date: flights, priced flights and their fares."""
    parsed = prov.parse_bodies(_responses(spark, folder)).where("is_object")
    trips = parsed.select("response_id", F.posexplode("body_obj.trips").alias("tp", "t"))
    dates = trips.select("response_id", "tp", "t.origin", "t.destination", F.posexplode("t.dates").alias("dp", "d"))
    priced = F.filter(F.col("d.flights"), lambda f: f["regularFare"].isNotNull())
    fares = F.aggregate(
        priced, F.lit(0), lambda acc, f: acc + F.coalesce(F.array_size(f["regularFare"]["fares"]), F.lit(0))
    )
    return dates.select(
        "response_id",
        (F.col("tp") + 1).cast("int").alias("trip_pos"),
        (F.col("dp") + 1).cast("int").alias("date_pos"),
        "origin",
        "destination",
        F.col("d.dateOut").alias("date_out"),
        F.coalesce(F.array_size("d.flights"), F.lit(0)).cast("int").alias("flights"),
        F.coalesce(F.array_size(priced), F.lit(0)).cast("int").alias("priced_flights"),
        F.coalesce(fares, F.lit(0)).cast("int").alias("fares"),
    )


def _outcome() -> F.Column:
    body = F.col("body_obj")
    has_priced = F.exists(
        body["trips"],
        lambda t: F.exists(t["dates"], lambda d: F.exists(d["flights"], lambda f: f["regularFare"].isNotNull())),
    )
    return (
        F.when(F.col("http_status").isNull(), F.lit("no_answer"))
        .when(F.col("http_status") != 200, F.lit("error"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(F.coalesce(F.array_size(body["trips"]), F.lit(0)) == 0, F.lit("no_trips"))
        .when(F.coalesce(has_priced, F.lit(False)), F.lit("priced"))
        .otherwise(F.lit("unpriced"))
    )


OUTCOMES = ["no_answer", "error", "not_json", "no_trips", "unpriced", "priced"]


def plan_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per search plan: answers by outcome, plans without answers as zeros."""
    parsed = prov.parse_bodies(_responses(spark, folder), keep=["plan_id", "http_status"])
    labelled = parsed.select("plan_id", _outcome().alias("outcome"))
    counts = labelled.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("responses"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )
    plans = _plans(spark, folder).select("plan_id")
    joined = plans.join(counts, "plan_id", "left")
    return joined.select("plan_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["responses", *OUTCOMES]])


def route_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per planned pair (codes trimmed, upper-cased): answers and priced fares."""
    plans = _plans(spark, folder)
    pairs = (
        plans.select("plan_id", F.explode("origins").alias("o"), "destinations")
        .select("plan_id", "o", F.explode("destinations").alias("d"))
        .select("plan_id", normalized_code(F.col("o")).alias("origin"), normalized_code(F.col("d")).alias("destination"))
        .distinct()
    )
    parsed = prov.parse_bodies(_responses(spark, folder), keep=["plan_id", "origin", "destination"])
    origin = normalized_code(F.col("origin"))

    def trip_fares(t):
        def date_fares(d):
            priced = F.filter(d["flights"], lambda f: f["regularFare"].isNotNull())
            return F.aggregate(
                priced, F.lit(0), lambda acc, f: acc + F.coalesce(F.array_size(f["regularFare"]["fares"]), F.lit(0))
            )

        per_date = F.aggregate(t["dates"], F.lit(0), lambda acc, d: acc + F.coalesce(date_fares(d), F.lit(0)))
        return F.when(normalized_code(t["origin"]) == origin, F.coalesce(per_date, F.lit(0))).otherwise(F.lit(0))

    fares = F.when(
        F.col("is_object"),
        F.coalesce(F.aggregate(F.col("body_obj.trips"), F.lit(0), lambda acc, t: acc + trip_fares(t)), F.lit(0)),
    ).otherwise(F.lit(0))
    per_response = parsed.select(
        "plan_id", origin.alias("origin"), normalized_code(F.col("destination")).alias("destination"), fares.alias("fares")
    )
    counts = per_response.groupBy("plan_id", "origin", "destination").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("fares").alias("fares")
    )
    joined = pairs.join(counts, ["plan_id", "origin", "destination"], "left")
    return joined.select(
        "plan_id",
        "origin",
        "destination",
        F.coalesce(F.col("responses"), F.lit(0)).cast("bigint").alias("responses"),
        F.coalesce(F.col("fares"), F.lit(0)).cast("bigint").alias("fares"),
    )


def unknown_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes in plans and answers that are not in the airport list."""
    plans = _plans(spark, folder)
    plan_codes = plans.select(F.explode(F.concat("origins", "destinations")).alias("code")).select(
        F.lit("plan").alias("source"), "code"
    )
    parsed = prov.parse_bodies(_responses(spark, folder)).where("is_object")
    trip_codes = parsed.select(F.explode("body_obj.trips").alias("t")).where(F.col("t").isNotNull())
    response_codes = trip_codes.select(F.explode(F.array("t.origin", "t.destination")).alias("code")).select(
        F.lit("response").alias("source"), "code"
    )
    counts = plan_codes.unionByName(response_codes).groupBy("source", "code").agg(F.count(F.lit(1)).alias("occurrences"))
    iata = read_table(spark, folder, "airports").select("iata").distinct()
    exact = counts.join(iata.withColumnRenamed("iata", "code"), "code", "left_anti")
    known = iata.select(F.col("iata").alias("norm"), F.lit(True).alias("normalized_known"))
    result = exact.join(known, normalized_code(F.col("code")) == F.col("norm"), "left")
    return result.select(
        "source", "code", "occurrences", F.coalesce(F.col("normalized_known"), F.lit(False)).alias("normalized_known")
    )


def quarantine_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Answers the collector cannot fully normalize, with the first reason.

    They are written to a quarantine with their bodies, then listed.
    """
    out = work_path(spark, "answer_quarantine")
    faults = answer_faults(_responses(spark, folder), provider="skyfare")
    faults.select("response_id", "provider", "body", "reason").write.parquet(out)
    return spark.read.parquet(out).select("response_id", "provider", "reason")


def provider_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field path seen in answer bodies, bodies carrying it, and use."""
    return field_inventory(_responses(spark, folder))


# Expected result of plan_searches in DuckDB SQL over the same tables.
PLAN_SEARCHES_SQL = """
WITH o AS (
  SELECT p.*, u.origin, u.origin_pos
  FROM search_plans p,
       LATERAL (SELECT unnest(p.origins) AS origin, unnest(generate_series(1, len(p.origins))) AS origin_pos) u
), od AS (
  SELECT o.*, v.destination, v.destination_pos
  FROM o,
       LATERAL (SELECT unnest(o.destinations) AS destination,
                       unnest(generate_series(1, len(o.destinations))) AS destination_pos) v
), f AS (
  SELECT plan_id, CAST(origin_pos AS INTEGER) AS origin_pos, CAST(destination_pos AS INTEGER) AS destination_pos,
         origin, destination, endpoint,
         coalesce(date_out, '2020-07-01') AS date_out, coalesce(date_in, '2020-07-17') AS date_in,
         coalesce(discount, '0') AS discount, coalesce(round_trip, 'true') AS round_trip,
         coalesce(teens, '0') AS teens, coalesce(adults, '1') AS adults, coalesce(children, '0') AS children,
         coalesce(infants, '0') AS infants, coalesce(is_connected, 'false') AS is_connected
  FROM od
)
SELECT plan_id, origin_pos, destination_pos, origin, destination, date_out, date_in,
       endpoint || '?ADT=' || adults || '&CHD=' || children || '&DateIn=' || date_in || '&DateOut=' || date_out
       || '&Destination=' || destination || '&Disc=' || discount || '&INF=' || infants || '&Origin=' || origin
       || '&RoundTrip=' || round_trip || '&TEEN=' || teens
       || '&FlexDaysIn=2&FlexDaysBeforeIn=2&FlexDaysOut=2&FlexDaysBeforeOut=2&ToUs=AGREED&IncludeConnectingFlights='
       || is_connected AS url
FROM f
"""

_CLOCK_SQL = r"""CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}Z')
     THEN date_trunc('second', try_strptime({x}, '%Y-%m-%dT%H:%M:%S.%gZ')) END"""


def _json_list(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'ARRAY' THEN CAST({doc}->'$.{path}' AS JSON[]) END"


def _json_len(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'ARRAY' THEN CAST(json_array_length({doc}, '$.{path}') AS INTEGER) END"


# Answers, their trips, dates and flights with 1-based positions.
ANSWER_ROWS_CTE_SQL = f"""
WITH r AS (
  SELECT response_id, plan_id, origin AS req_origin, destination AS req_destination, http_status,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END AS obj,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM provider_responses
), o AS (SELECT * FROM r WHERE obj)
, t AS (
  SELECT response_id, j, unnest(trips) AS trip, CAST(unnest(generate_series(1, len(trips))) AS INTEGER) AS trip_pos
  FROM (SELECT response_id, j, {_json_list('j', 'trips')} AS trips FROM o)
), d AS (
  SELECT response_id, j, trip_pos, trip, unnest(dates) AS dt, CAST(unnest(generate_series(1, len(dates))) AS INTEGER) AS date_pos
  FROM (SELECT *, {_json_list('trip', 'dates')} AS dates FROM t)
), f AS (
  SELECT response_id, j, trip_pos, trip, date_pos, unnest(flights) AS fl,
         CAST(unnest(generate_series(1, len(flights))) AS INTEGER) AS flight_pos
  FROM (SELECT *, {_json_list('dt', 'flights')} AS flights FROM d)
), p AS (
  SELECT *, {_json_list("fl", "regularFare.fares")} AS fare_list FROM f
  WHERE json_type(fl, '$.regularFare') = 'OBJECT'
), x AS (
  SELECT response_id, j->>'$.serverTimeUTC' AS ts_text, trip->>'$.origin' AS origin,
         trip->>'$.destination' AS destination, fl->>'$.flightNumber' AS flightNumber,
         CASE WHEN json_type(fl, '$.timeUTC') = 'ARRAY' THEN fl->'$.timeUTC'->>0 END AS dep_text,
         CASE WHEN json_type(fl, '$.timeUTC') = 'ARRAY' THEN fl->'$.timeUTC'->>1 END AS arr_text,
         unnest(fare_list) AS fare
  FROM p
), fares AS (
  SELECT response_id, {_CLOCK_SQL.format(x='ts_text')} AS ts, origin, destination, flightNumber,
         {_CLOCK_SQL.format(x='dep_text')} AS departureTime, {_CLOCK_SQL.format(x='arr_text')} AS arrivalTime,
         CASE WHEN json_type(fare, '$.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(fare->>'$.amount' AS DOUBLE) END AS amount
  FROM x
)
"""

RESPONSE_ENVELOPES_SQL = ANSWER_ROWS_CTE_SQL + f"""
SELECT response_id, http_status, obj AS parsed, CASE WHEN obj THEN j->>'$.serverTimeUTC' END AS ts,
       CASE WHEN obj THEN {_json_len('j', 'trips')} END AS trip_count
FROM r
"""

PROVIDER_FARES_SQL = ANSWER_ROWS_CTE_SQL + """
SELECT response_id, ts, origin, destination, flightNumber, departureTime, arrivalTime, amount FROM fares
"""

PUBLISH_ROUNDTRIP_SQL = ANSWER_ROWS_CTE_SQL + """
SELECT ts, origin, destination, flightNumber, departureTime, arrivalTime, amount FROM fares
"""

RESPONSES_TO_PRICES_SQL = ANSWER_ROWS_CTE_SQL + """
, w AS (
  SELECT time_bucket(INTERVAL '1 minute', ts, TIMESTAMP '1970-01-01') AS ts, origin, destination, flightNumber,
         departureTime, amount
  FROM fares WHERE ts IS NOT NULL AND amount IS NOT NULL
)
SELECT ts, origin, destination, flightNumber, departureTime, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, origin, destination, departureTime
                               ORDER BY amount, flightNumber NULLS FIRST) AS rn FROM w) WHERE rn = 1
"""

UNPRICED_FLIGHTS_SQL = ANSWER_ROWS_CTE_SQL + """
SELECT response_id, trip_pos, date_pos, flight_pos, fl->>'$.flightNumber' AS flightNumber,
       CASE WHEN json_type(fl, '$.regularFare') IS NULL THEN 'missing' ELSE 'null' END AS reason
FROM f
WHERE json_type(fl) = 'OBJECT' AND (json_type(fl, '$.regularFare') IS NULL OR json_type(fl, '$.regularFare') = 'NULL')
"""

RESPONSE_DATE_COUNTS_SQL = ANSWER_ROWS_CTE_SQL + f"""
, per_date AS (
  SELECT response_id, trip_pos, date_pos,
         count(*) FILTER (WHERE json_type(fl, '$.regularFare') = 'OBJECT') AS priced_flights,
         sum(CASE WHEN json_type(fl, '$.regularFare') = 'OBJECT'
                  THEN coalesce({_json_len('fl', 'regularFare.fares')}, 0) ELSE 0 END) AS fares
  FROM f GROUP BY ALL
)
SELECT d.response_id, d.trip_pos, d.date_pos, d.trip->>'$.origin' AS origin, d.trip->>'$.destination' AS destination,
       d.dt->>'$.dateOut' AS date_out,
       CAST(coalesce({_json_len('d.dt', 'flights')}, 0) AS INTEGER) AS flights,
       CAST(coalesce(per_date.priced_flights, 0) AS INTEGER) AS priced_flights,
       CAST(coalesce(per_date.fares, 0) AS INTEGER) AS fares
FROM d LEFT JOIN per_date USING (response_id, trip_pos, date_pos)
"""

PLAN_RESPONSE_OUTCOMES_SQL = ANSWER_ROWS_CTE_SQL + f"""
, priced AS (
  SELECT response_id, bool_or(json_type(fl, '$.regularFare') = 'OBJECT') AS any_priced FROM f GROUP BY 1
), outcome AS (
  SELECT r.plan_id,
         CASE WHEN r.http_status IS NULL THEN 'no_answer'
              WHEN r.http_status <> 200 THEN 'error'
              WHEN NOT r.obj THEN 'not_json'
              WHEN coalesce({_json_len('r.j', 'trips')}, 0) = 0 THEN 'no_trips'
              WHEN coalesce(priced.any_priced, false) THEN 'priced'
              ELSE 'unpriced' END AS outcome
  FROM r LEFT JOIN priced USING (response_id)
)
SELECT s.plan_id, count(o.outcome) AS responses,
       count(*) FILTER (WHERE o.outcome = 'no_answer') AS no_answer,
       count(*) FILTER (WHERE o.outcome = 'error') AS error,
       count(*) FILTER (WHERE o.outcome = 'not_json') AS not_json,
       count(*) FILTER (WHERE o.outcome = 'no_trips') AS no_trips,
       count(*) FILTER (WHERE o.outcome = 'unpriced') AS unpriced,
       count(*) FILTER (WHERE o.outcome = 'priced') AS priced
FROM search_plans s LEFT JOIN outcome o ON o.plan_id = s.plan_id
GROUP BY s.plan_id
"""

ROUTE_COVERAGE_SQL = ANSWER_ROWS_CTE_SQL + f"""
, pairs AS (
  SELECT DISTINCT plan_id, upper(trim(o)) AS origin, upper(trim(dd)) AS destination
  FROM (SELECT plan_id, unnest(origins) AS o, destinations FROM search_plans),
       LATERAL (SELECT unnest(destinations) AS dd)
), per_answer AS (
  SELECT r.response_id, r.plan_id, upper(trim(r.req_origin)) AS origin, upper(trim(r.req_destination)) AS destination,
         coalesce((SELECT sum(coalesce({_json_len('p.fl', 'regularFare.fares')}, 0)) FROM p
                   WHERE p.response_id = r.response_id
                     AND upper(trim(p.trip->>'$.origin')) = upper(trim(r.req_origin))), 0) AS fares
  FROM r
), counts AS (
  SELECT plan_id, origin, destination, count(*) AS responses, sum(fares) AS fares FROM per_answer GROUP BY ALL
)
SELECT pairs.plan_id, pairs.origin, pairs.destination,
       coalesce(counts.responses, 0) AS responses, CAST(coalesce(counts.fares, 0) AS BIGINT) AS fares
FROM pairs LEFT JOIN counts
  ON counts.plan_id = pairs.plan_id AND counts.origin = pairs.origin AND counts.destination = pairs.destination
"""

UNKNOWN_AIRPORT_CODES_SQL = ANSWER_ROWS_CTE_SQL + """
, codes AS (
  SELECT 'plan' AS source, unnest(list_concat(origins, destinations)) AS code FROM search_plans
  UNION ALL
  SELECT 'response', trip->>'$.origin' FROM t WHERE json_type(trip) = 'OBJECT'
  UNION ALL
  SELECT 'response', trip->>'$.destination' FROM t WHERE json_type(trip) = 'OBJECT'
), counted AS (SELECT source, code, count(*) AS occurrences FROM codes GROUP BY ALL)
SELECT source, code, occurrences,
       EXISTS (SELECT 1 FROM airports a WHERE a.iata = upper(trim(counted.code))) AS normalized_known
FROM counted
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata = counted.code)
"""


# Expected messages of the collector in DuckDB SQL: each usable answer rebuilt
# as {trips, ts} with JSON functions (compare ``value`` as parsed JSON).
COLLECT_MESSAGES_SQL = r"""
WITH r AS (
  SELECT response_id,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END AS obj,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM provider_responses
)
SELECT response_id, CAST(json_object(
  'trips', CASE WHEN json_type(j, '$.trips') = 'ARRAY' THEN to_json([
     CASE WHEN json_type(t) = 'NULL' THEN NULL ELSE json_object(
       'origin', t->>'$.origin', 'destination', t->>'$.destination',
       'dates', CASE WHEN json_type(t, '$.dates') = 'ARRAY' THEN to_json([
          CASE WHEN json_type(d) = 'NULL' THEN NULL ELSE json_object(
            'date_out', d->>'$.dateOut',
            'flights', CASE WHEN json_type(d, '$.flights') = 'ARRAY' THEN to_json([
               json_object(
                 'fares', CASE WHEN json_type(f, '$.regularFare.fares') = 'ARRAY' THEN to_json([
                    CASE WHEN json_type(x) = 'NULL' THEN NULL ELSE json_object('amount',
                      CASE WHEN json_type(x, '$.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                           THEN CAST(x->>'$.amount' AS DOUBLE) END) END
                    FOR x IN CAST(f->'$.regularFare.fares' AS JSON[])]) END,
                 'flight_number', f->>'$.flightNumber',
                 'time', CASE WHEN json_type(f, '$.timeUTC') = 'ARRAY' THEN f->'$.timeUTC' END)
               FOR f IN CAST(d->'$.flights' AS JSON[]) IF json_type(f, '$.regularFare') = 'OBJECT']) END) END
          FOR d IN CAST(t->'$.dates' AS JSON[])]) END) END
     FOR t IN CAST(j->'$.trips' AS JSON[])]) END,
  'ts', j->>'$.serverTimeUTC') AS VARCHAR) AS value
FROM r WHERE obj
"""

PUBLISH_MESSAGES_SQL = "SELECT response_id, CAST(NULL AS BLOB) AS key, encode(value) AS value FROM (" + COLLECT_MESSAGES_SQL + ")"
