"""Relational jobs against their expected results in DuckDB SQL, on two data sets:
the small scale tables and the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from farewatch.plans import advice, providers
from tests.conftest import assert_same, duck, spark_rows


def _as_json(pdf, column):
    import json

    out = pdf.copy()
    out[column] = out[column].map(
        lambda v: None if v is None else json.dumps(json.loads(bytes(v).decode() if isinstance(v, (bytes, bytearray)) else v), sort_keys=True)
    )
    for c in out.columns:
        if c != column:
            out[c] = out[c].map(lambda v: bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v)
    return out


@pytest.mark.parametrize("name", ["unknown_airport_codes", "route_coverage", "plan_response_outcomes"])
def test_plan_checks_match_sql_at_larger_scale(spark, data_dir, name):
    """sf0.1 holds the dirty plan codes (padded, lower case) the small scale lacks."""
    folder = f"{data_dir}/sf0.1"
    got = spark_rows(getattr(providers, name)(spark, folder))
    want = duck(folder).execute(getattr(providers, name.upper() + "_SQL")).df()
    assert_same(got, want)


def test_plan_trips_match_sql_at_larger_scale(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = spark_rows(advice.cheapest_plan_trips(spark, folder))
    assert len(got) > 0 and got["returnTime"].notna().any()
    assert_same(got, duck(folder).execute(advice.CHEAPEST_PLAN_TRIPS_SQL).df())
