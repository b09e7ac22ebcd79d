"""Strict checks on raw JSON payload text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "~end of payload~"   # no payload has a field of this name

# A line that a JSON number, boolean, array or object becomes when it is read as text.
NOT_A_STRING = r"(?m)^(?:-?\d[\d.eE+-]*|true|false|[\[{].*)$"


def wrapped(value: Column, schema: T.DataType) -> Column:
    """The text parsed with ``schema`` inside a wrapper that shows where it ends; see ``whole_object``.

    Spark's parser stops after the first value, so the payload is put into an array
    with a field after it: the array has one element and the field is reached only
    when the payload ends where its object does.
    """
    wrapper = T.StructType([T.StructField("payload", T.ArrayType(schema)), T.StructField(END, T.BooleanType())])
    return F.from_json(F.concat(F.lit('{"payload":['), value, F.lit(f'],"{END}":true}}')), wrapper, STRICT)


def whole_object(value: Column, parsed: Column) -> Column:
    """What ``wrapped`` parsed if the text is one JSON object and nothing else, or null."""
    ended = parsed[END] & (F.size(parsed["payload"]) == 1) & F.rtrim(value, F.lit(" \t\r\n")).endswith("}")
    return F.when(ended, parsed["payload"][0])


def is_json_object(value) -> Column:
    """True when the whole text is one JSON object (an empty object included)."""
    v = F.col(value) if isinstance(value, str) else value
    return whole_object(v, wrapped(v, T.MapType(T.StringType(), T.StringType()))).isNotNull()


def sent_as_strings(value: Column, fields: dict[str, Column]) -> Column:
    """False when one of the fields was sent as a number, boolean, object or array.

    ``fields`` has the parsed column of each path.  Spark's parser reads any value as
    text, and text that looks like no other type was a string.  Only records with a
    field that does look so are parsed again with their types.
    """
    suspect = F.concat_ws("\n", *fields.values()).rlike(NOT_A_STRING)
    typed = F.try_parse_json(value)
    kinds = [F.schema_of_variant(F.variant_get(typed, path, "variant")) for path in fields]
    strings = reduce(lambda a, b: a & b, [F.coalesce(k, F.lit("VOID")).isin("STRING", "VOID") for k in kinds])
    return F.when(suspect, strings).otherwise(F.lit(True))
