"""Decode raw topic records into typed rows, and set aside the ones that fail.

Each decoder parses the JSON payload once with an explicit schema and keeps a
record only when its key is present and every required field is present,
non-null and of its type.  ``from_json`` gives null for an absent field, a
JSON null, a number of the wrong type and an integer outside 32 bits alike, so
one null check per required field covers them all.  It reads any value as text,
so the types of required strings are checked on the payload itself.  Rejected
records get one reason, the first that applies:

``null_key``, ``null_value`` (never for the settings log, where a null value
deletes the key), ``malformed`` (not a JSON object), ``missing_field`` and,
for position records, ``bad_position``.

The reason is worked out only for records that fail, so valid records are
parsed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.jsonchecks import is_json_object, sent_as_strings, whole_object, wrapped
from footfall.schemas import (
    COUNTRY_LOCATION, DEFAULT_SETTING, DETECTION_WIRE, EDGE_FIELDS, POSITION_RECORD_WIRE,
    SETTING_STRING_FIELDS, SIGNUP_WIRE, ZONE_CODES,
)


def _all(cols) -> Column:
    return reduce(lambda a, b: a & b, cols)


def parse_once(raw: DataFrame, schema, name: str) -> DataFrame:
    """Add column ``name``: the payload parsed with ``schema``, exactly once per row.

    Left alone, the optimizer rewrites every field access on a ``from_json``
    result into its own ``from_json`` with a one-field schema, and pushes the
    validity filter below the projection, so a payload would be parsed once
    per required field.  Setting a parse option keeps the schema whole, and
    producing the struct from a one-element generator stops filters on its
    fields from being pushed beneath the parse.
    """
    parsed = raw.select("*", F.explode(F.array(wrapped(F.col("value"), schema))).alias("_parsed"))
    return parsed.select(*raw.columns, F.explode(F.array(whole_object(F.col("value"), F.col("_parsed")))).alias(name))


DETECTION_STRINGS = ["apMac", "groupName", "hotSpot", "sensorName", "spotId", "device.clientMac", "device.seenTime",
                     "countryLocation.countryId", "countryLocation.stateId", "countryLocation.cityId"]


def _field(record: Column, path: str) -> Column:
    return reduce(lambda column, name: column[name], path.split("."), record)


def detection_strings_ok(d: Column, path: str = "$", more: dict[str, Column] | None = None) -> Column:
    """True when the required strings of the detection ``d``, at ``path`` in the payload, were sent as strings."""
    return sent_as_strings(F.col("value"), {f"{path}.{name}": _field(d, name) for name in DETECTION_STRINGS} | (more or {}))


def detection_complete(d: Column) -> Column:
    """True when a parsed detection has every required field.

    Required: apMac, groupName, hotSpot, sensorName, spotId, the device with
    clientMac, location (with its x and y lists), rssi, seenEpoch and
    seenTime, and apFloors.  countryLocation is optional, but when present it
    needs countryId, stateId and cityId.
    """
    dev = d["device"]
    loc = dev["location"]
    cl = d["countryLocation"]
    required = [d["apMac"], d["groupName"], d["hotSpot"], d["sensorName"], d["spotId"],
                dev, dev["clientMac"], loc, loc["x"], loc["y"], dev["rssi"],
                dev["seenEpoch"], dev["seenTime"], d["apFloors"]]
    location_ok = cl.isNull() | _all([cl[f].isNotNull() for f in ("countryId", "stateId", "cityId")])
    return F.coalesce(_all([c.isNotNull() for c in required]) & location_ok, F.lit(False))


def country_location(d: Column) -> Column:
    """The newest form of countryLocation: null stays null, an absent zipCode is ""."""
    cl = d["countryLocation"]
    return F.when(cl.isNull(), F.lit(None).cast(COUNTRY_LOCATION)).otherwise(F.struct(
        cl["countryId"].alias("countryId"),
        cl["stateId"].alias("stateId"),
        cl["cityId"].alias("cityId"),
        F.coalesce(cl["zipCode"], F.lit("")).alias("zipCode"),
    ))


def payload_generation(d: Column) -> Column:
    """1 without countryLocation, 2 with it but no zipCode field, 3 with a zipCode field."""
    cl = d["countryLocation"]
    return (F.when(cl.isNull(), F.lit(1))
            .when(F.map_contains_key(cl, "zipCode"), F.lit(3))
            .otherwise(F.lit(2)))


def detection_struct(d: Column) -> Column:
    """The whole detection, unchanged but for countryLocation brought to its newest form."""
    return F.struct(
        d["apMac"].alias("apMac"), d["groupName"].alias("groupName"),
        d["hotSpot"].alias("hotSpot"), d["sensorName"].alias("sensorName"),
        d["spotId"].alias("spotId"), d["device"].alias("device"),
        d["apFloors"].alias("apFloors"), country_location(d).alias("countryLocation"),
    )


def _detection_columns(d: Column) -> list[Column]:
    dev = d["device"]
    return [
        d["sensorName"].alias("sensorName"),
        d["spotId"].alias("spotId"),
        dev["rssi"].alias("rssi"),
        dev["seenEpoch"].alias("seenEpoch"),
        dev["clientMac"].alias("clientMac"),
        dev["manufacturer"].alias("manufacturer"),
        country_location(d).alias("countryLocation"),
        payload_generation(d).alias("generation"),
        detection_struct(d).alias("event"),
    ]


def _reason(key: Column, value: Column, fields_ok: Column, deletion_allowed: bool = False,
            position_ok: Column | None = None) -> Column:
    ok = fields_ok if position_ok is None else fields_ok & position_ok
    chain = F.when(key.isNull(), F.lit("null_key"))
    if deletion_allowed:
        chain = chain.when(value.isNull(), F.lit(None).cast("string"))
    else:
        chain = chain.when(value.isNull(), F.lit("null_value"))
    chain = (chain.when(ok, F.lit(None).cast("string"))
             .when(~is_json_object(value), F.lit("malformed"))
             .when(~fields_ok, F.lit("missing_field")))
    if position_ok is not None:
        chain = chain.when(~position_ok, F.lit("bad_position"))
    return chain.otherwise(F.lit(None).cast("string"))


# ---------------------------------------------------------------- sightings

def _parsed_sightings(raw: DataFrame) -> DataFrame:
    return parse_once(raw, DETECTION_WIRE, "_d")


def decode_sightings(raw: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Valid sighting records as typed rows.

    Columns: key, seq, arrived, sensorName, spotId, rssi, seenEpoch,
    clientMac, manufacturer, countryLocation, generation and ``event``, the
    whole detection.  Landing copies are kept; see ``one_per_seq``.

    With ``keep_failed`` the records that fail stay, told apart by the column
    ``valid``, and their payload is in ``value``, which is null for valid ones.
    ``reject_sightings`` then needs to parse only those to find their reasons.
    """
    p = _parsed_sightings(raw)
    d = F.col("_d")
    valid = F.col("key").isNotNull() & detection_complete(d) & detection_strings_ok(d)
    if keep_failed:
        return (p.withColumn("valid", F.coalesce(valid, F.lit(False)))
                .select("key", "seq", "arrived", "valid", F.when(~F.col("valid"), F.col("value")).alias("value"),
                        *_detection_columns(d)))
    return p.where(valid).select("key", "seq", "arrived", *_detection_columns(d))


def reject_sightings(raw: DataFrame) -> DataFrame:
    """Raw sighting rows that fail decoding, with a ``reason`` column."""
    p = _parsed_sightings(raw)
    reason = _reason(F.col("key"), F.col("value"), detection_complete(F.col("_d")) & detection_strings_ok(F.col("_d")))
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_d")


# ---------------------------------------------------------------- positions

def _position_ok(position: Column) -> Column:
    return position.isin(*ZONE_CODES.keys())


def _parsed_positions(raw: DataFrame) -> DataFrame:
    return parse_once(raw, POSITION_RECORD_WIRE, "_r")


def _position_fields_ok(r: Column) -> Column:
    return (detection_complete(r["deviceDetectedEvent"]) & F.coalesce(r["position"].isNotNull(), F.lit(False))
            & detection_strings_ok(r["deviceDetectedEvent"], "$.deviceDetectedEvent", {"$.position": r["position"]}))


def decode_positions(raw: DataFrame) -> DataFrame:
    """Valid position records: a complete detection and a zone spelled exactly.

    Columns as :func:`decode_sightings` plus ``position``.
    """
    p = _parsed_positions(raw)
    r = F.col("_r")
    ok = F.col("key").isNotNull() & _position_fields_ok(r) & _position_ok(r["position"])
    return (p.where(ok)
            .select("key", "seq", "arrived", *_detection_columns(r["deviceDetectedEvent"]),
                    r["position"].alias("position")))


def reject_positions(raw: DataFrame) -> DataFrame:
    """Raw position rows that fail decoding, with a ``reason`` column."""
    p = _parsed_positions(raw)
    r = F.col("_r")
    reason = _reason(F.col("key"), F.col("value"), _position_fields_ok(r),
                     position_ok=F.coalesce(_position_ok(r["position"]), F.lit(False)))
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_r")


# ---------------------------------------------------------------- sign-ups

def _parsed_signups(raw: DataFrame) -> DataFrame:
    return parse_once(raw, SIGNUP_WIRE, "_u")


def _signup_ok(u: Column) -> Column:
    return F.coalesce(u["username"].isNotNull(), F.lit(False)) & sent_as_strings(F.col("value"), {"$.username": u["username"]})


def decode_signups(raw: DataFrame) -> DataFrame:
    """Valid sign-ups: key, seq, arrived and the payload's username, all as sent."""
    p = _parsed_signups(raw)
    u = F.col("_u")
    return (p.where(F.col("key").isNotNull() & _signup_ok(u))
            .select("key", "seq", "arrived", u["username"].alias("username")))


def reject_signups(raw: DataFrame) -> DataFrame:
    """Raw sign-up rows that fail decoding, with a ``reason`` column."""
    p = _parsed_signups(raw)
    reason = _reason(F.col("key"), F.col("value"), _signup_ok(F.col("_u")))
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_u")


# ---------------------------------------------------------------- settings log

def _variant_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _parsed_settings(raw: DataFrame) -> DataFrame:
    # The settings log is small; a variant keeps the JSON type of every field,
    # so an edge sent as a string or a spot sent as a number can be told apart.
    return raw.select("*", F.explode(F.array(F.try_parse_json("value"))).alias("_v"))


def _setting_fields_ok(v: Column) -> Column:
    checks = [is_json_object("value"), _variant_type(v, "id") == F.lit("STRING")]
    for edge in EDGE_FIELDS:
        t = _variant_type(v, edge)
        checks.append(t.isNull() | (t == F.lit("VOID")) | (
            (t == F.lit("BIGINT")) & F.try_variant_get(v, f"$.{edge}", "int").isNotNull()))
    return F.coalesce(_all(checks), F.lit(False))


def _setting_values(v: Column) -> list[tuple[str, Column]]:
    cols = [("id", F.variant_get(v, "$.id", "string"))]
    for name in SETTING_STRING_FIELDS:
        cols.append((name, F.when(_variant_type(v, name) == F.lit("STRING"),
                                  F.variant_get(v, f"$.{name}", "string"))
                     .otherwise(F.lit(DEFAULT_SETTING[name]))))
    for edge in EDGE_FIELDS:
        cols.append((edge, F.coalesce(F.try_variant_get(v, f"$.{edge}", "int"),
                                      F.lit(DEFAULT_SETTING[edge]))))
    return cols


def decode_settings(raw: DataFrame) -> DataFrame:
    """The settings log with defaults filled in and deletions kept.

    Columns: key, seq, arrived, deleted, id, spot, sensorId, location, inEdge,
    limitEdge, outEdge.  A null value is a deletion: ``deleted`` is true and
    the setting columns are null.  Each absent field takes its default on its
    own; string fields that are not JSON strings take theirs too.
    """
    p = _parsed_settings(raw)
    v = F.col("_v")
    deleted = F.col("value").isNull()
    valid = F.col("key").isNotNull() & (deleted | _setting_fields_ok(v))
    values = [F.when(~deleted, c).alias(name) for name, c in _setting_values(v)]
    return p.where(valid).select("key", "seq", "arrived", deleted.alias("deleted"), *values)


def reject_settings(raw: DataFrame) -> DataFrame:
    """Raw settings rows that fail decoding, with a ``reason`` column."""
    p = _parsed_settings(raw)
    v = F.col("_v")
    reason = _reason(F.col("key"), F.col("value"), _setting_fields_ok(v), deletion_allowed=True)
    return p.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_v")
