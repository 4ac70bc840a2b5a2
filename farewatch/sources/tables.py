"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read one named table; pass ``schema`` to read with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_in_stored_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its stored position: file name, then row within the file.

    Adds ``_file`` and ``_row`` columns taken from Parquet file metadata, so the
    order is exact without a single-task sort or a monotonic id.
    """
    return stored_place(spark.read.parquet(table_path(folder, name)))


def stored_place(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` to a table or stream read from Parquet files."""
    return df.select("*", df["_metadata.file_name"].alias("_file"), df["_metadata.row_index"].alias("_row"))


def read_table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """One named table as a stream, whether it is a file or a folder of files."""
    # Streams read folders or patterns; this pattern matches the one name.
    return spark.readStream.schema(schema).parquet(table_path(folder, name)[:-1] + "[t]")
