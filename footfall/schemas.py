"""Record types, defaults and zone codes of the presence service.

The message topics carry JSON payloads under a string key.  The schemas below
are the typed shapes those payloads decode into; every field is nullable in
Spark, so required fields are checked explicitly by the decoders.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw envelope shared by the four topics once landed as tables.
ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
])

# Topic (table) names.
SIGHTINGS = "sightings"
POSITIONS = "device_positions"
SETTINGS = "sensor_settings"
SIGNUPS = "signups"
TOPICS = (SIGHTINGS, POSITIONS, SETTINGS, SIGNUPS)

# Accounting records of the guest Wi-Fi, landed like the topics but with typed columns.
SESSION_ACTIVITY = "session_activity"
ACTIVITY = ("seq long, arrived timestamp, sessionId long, status string, eventTime timestamp, username string, "
            "clientMac string, spotId string, bytesIn long, bytesOut long")

DEVICE_LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("unc", T.DoubleType()),
    T.StructField("x", T.ArrayType(T.StringType(), True)),
    T.StructField("y", T.ArrayType(T.StringType(), True)),
])

DEVICE = T.StructType([
    T.StructField("clientMac", T.StringType()),
    T.StructField("ipv4", T.StringType()),
    T.StructField("ipv6", T.StringType()),
    T.StructField("location", DEVICE_LOCATION),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("seenEpoch", T.IntegerType()),
    T.StructField("seenTime", T.StringType()),
    T.StructField("ssid", T.StringType()),
])

COUNTRY_LOCATION = T.StructType([
    T.StructField("countryId", T.StringType()),
    T.StructField("stateId", T.StringType()),
    T.StructField("cityId", T.StringType()),
    T.StructField("zipCode", T.StringType()),
])


def detection_schema(country_location: T.DataType = COUNTRY_LOCATION) -> T.StructType:
    """The detection record; ``countryLocation`` may be read with another type."""
    return T.StructType([
        T.StructField("apMac", T.StringType()),
        T.StructField("groupName", T.StringType()),
        T.StructField("hotSpot", T.StringType()),
        T.StructField("sensorName", T.StringType()),
        T.StructField("spotId", T.StringType()),
        T.StructField("device", DEVICE),
        T.StructField("apFloors", T.ArrayType(T.StringType(), True)),
        T.StructField("countryLocation", country_location),
    ])


# Detection as decoded in its newest form.
DETECTION = detection_schema()

# Wire form used for reading: countryLocation as a map keeps the difference
# between an absent zipCode and one that is present, which the payload
# generations hinge on.
DETECTION_WIRE = detection_schema(T.MapType(T.StringType(), T.StringType(), True))

POSITION_RECORD_WIRE = T.StructType([
    T.StructField("deviceDetectedEvent", DETECTION_WIRE),
    T.StructField("position", T.StringType()),
])

SIGNUP_WIRE = T.StructType([T.StructField("username", T.StringType())])

# Sensor thresholds; a record replaces the previous one for its key whole and
# every absent field takes its default on its own.
SETTING_STRING_FIELDS = ("spot", "sensorId", "location")
EDGE_FIELDS = ("inEdge", "limitEdge", "outEdge")
SETTING_FIELDS = ("id",) + SETTING_STRING_FIELDS + EDGE_FIELDS

# Defaults of a sensor setting: the string fields and the three edges in dBm.
DEFAULT_SETTING = {
    "id": "default",
    "spot": "default",
    "sensorId": "default",
    "location": "default",
    "inEdge": -35,
    "limitEdge": -45,
    "outEdge": -300,
}

# Zones and their numeric codes; a higher code is closer to the sensor.
ZONE_CODES = {"IN": 3, "LIMIT": 2, "OUT": 1, "NO_POSITION": -1}
IN_RANGE_ZONES = ("IN", "LIMIT", "OUT")

# Record keys under which the two live counters publish their totals.
DEVICES_COUNTER_KEY = "unique-devices-detected-count"
USERS_COUNTER_KEY = "unique-devices-registered-count"

# Reasons a record is set aside, in the order they are tested.
REJECT_REASONS = ("null_key", "null_value", "malformed", "missing_field", "bad_position")
