"""Parse JSON text that should hold exactly one object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.functions.schemas import JSON_OPTIONS


def json_object(text: Column, schema: T.StructType) -> Column:
    """The object that ``text`` holds, or null.

    Null is returned for anything but valid UTF-8 text of exactly one JSON
    object: arrays, scalars, cut-off text, single-quoted text, and an object
    followed by anything else. Fields of another type than ``schema`` says
    are null.
    """
    # Set into an array before an end mark, the text must add one element. The mark is
    # a digest of the text, so no text can hold its own.
    mark = F.hex(F.xxhash64(text))
    wrapped = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]')))
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.StringType())]))
    items = F.from_json(wrapped, marked, {**JSON_OPTIONS, "allowSingleQuotes": "false"})

    def only(found: Column) -> Column:
        value = found[0].dropFields("_end") if schema.fields else found[0]
        return F.when((F.size(found) == 2) & (found[1]["_end"] == mark), value)

    return F.transform(F.array(items), only)[0]


def parse_objects(df: DataFrame, text: Column, schema: T.StructType, keep: list[str], parsed: str, flag: str) -> DataFrame:
    """Select ``keep`` plus ``parsed`` (the text parsed with ``schema``) and
    ``flag`` (true when the text is one JSON object)."""
    first = df.select(*keep, json_object(text, schema).alias(parsed))
    return first.select(*keep, parsed, F.col(parsed).isNotNull().alias(flag))
