"""farewatch: airline fare tracking on Apache Spark.

The package turns saved provider answers into a common message format,
flattens messages into typed fare rows, reduces fares to per-window minima,
and keeps a price history with a keep-lowest merge.  Every job is a plain
DataFrame transform so that batch backfills and Structured Streaming jobs
share the same logic.

Layout:

* ``functions``  column expressions and schemas (clock parsing, windows, JSON).
* ``sources``    readers and writers: tables, message topics, the price table.
* ``operators``  DataFrame -> DataFrame transforms (flatten, normalize, reduce,
  merge, validate, late records).
* ``streaming``  Structured Streaming jobs built from the same operators.
* ``plans``      ready-made jobs that read a folder of tables and return results.
"""

from farewatch.session import prepare_session, work_path

__all__ = ["prepare_session", "work_path"]
