"""Profile arbitrary JSON bodies: which field paths occur.

Bodies have no fixed schema here, so a small Arrow-batched helper walks each
parsed body and counts its distinct paths per batch; Spark then adds the
counts up.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Paths the availability normalization reads, with array markers removed.
USED_PATHS = {
    "serverTimeUTC",
    "trips",
    "trips.origin",
    "trips.destination",
    "trips.dates",
    "trips.dates.dateOut",
    "trips.dates.flights",
    "trips.dates.flights.flightNumber",
    "trips.dates.flights.timeUTC",
    "trips.dates.flights.regularFare",
    "trips.dates.flights.regularFare.fares",
    "trips.dates.flights.regularFare.fares.amount",
}


def _paths(node, prefix: str, out: set) -> None:
    """Collect key paths below ``node``; an array level adds '[]' to its key."""
    if isinstance(node, dict):
        for key, value in node.items():
            path = f"{prefix}.{key}" if prefix else key
            _walk_value(value, path, out)
    elif isinstance(node, list):
        for item in node:
            _paths(item, prefix, out)


def _walk_value(value, path: str, out: set) -> None:
    while isinstance(value, list):
        path += "[]"
        # Arrays of arrays add one marker per level; elements are walked below.
        nested = [v for v in value if isinstance(v, list)]
        if nested and len(nested) == len(value):
            value = [x for v in nested for x in v]
            continue
        break
    out.add(path)
    if isinstance(value, list):
        for item in value:
            if isinstance(item, (dict, list)):
                _paths(item, path, out)
    elif isinstance(value, dict):
        _paths(value, path, out)


def _count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bodies: Counter = Counter()
        for body in batch["body"]:
            try:
                doc = json.loads(body)
            except (TypeError, ValueError):
                continue
            if isinstance(doc, dict):
                found: set = set()
                _paths(doc, "", found)
                bodies.update(found)
        yield pd.DataFrame({"path": pd.Series(list(bodies), dtype="object"), "bodies": pd.Series(list(bodies.values()), dtype="int64")})


# Ship this module's helpers with the task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def field_inventory(responses: DataFrame) -> DataFrame:
    """Per field path: how many bodies carry it and whether normalization uses it."""
    bodies = responses.select("body").where(F.col("body").isNotNull())
    parts = bodies.mapInPandas(_count_paths, "path string, bodies long")
    counts = parts.groupBy("path").agg(F.sum("bodies").alias("bodies"))
    used = F.regexp_replace("path", r"\[\]", "").isin(sorted(USED_PATHS))
    return counts.select("path", "bodies", used.alias("used"))
