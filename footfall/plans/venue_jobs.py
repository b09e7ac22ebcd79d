"""Jobs for venues and their guest Wi-Fi: sessions, visitors, conversion, erasure, daily report, forecast."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.jsonchecks import sent_as_strings, whole_object, wrapped
from footfall.operators import venues, wifi
from footfall.plans.counter_jobs import first_signups
from footfall.plans.presence_jobs import positions_of
from footfall.schemas import ACTIVITY, POSITIONS, SESSION_ACTIVITY, SIGHTINGS, SIGNUPS
from footfall.session import run_folder, stored
from footfall.sources.topics import read_topic, topic_path

FORECAST_START = datetime(2024, 3, 25, tzinfo=timezone.utc)


def read_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ACTIVITY).parquet(topic_path(tables_dir, SESSION_ACTIVITY))


def wifi_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each guest Wi-Fi session: who used which device where, for how long, and how much data."""
    return wifi.sessions(read_activity(spark, tables_dir))


def resolve_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts and devices that belong together, as one visitor each, to count people."""
    return wifi.visitors(wifi_sessions(spark, tables_dir))


def signup_conversion_by_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue spot: devices seen, sign-ups of users last seen there, and their ratio."""
    return wifi.signup_conversion(first_signups(spark, tables_dir), wifi.personal_devices(wifi_sessions(spark, tables_dir)),
                                  positions_of(spark, tables_dir, distinct_seq=False))


def daily_venue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue spot and local day: devices, new ones, those inside, busiest hour, visits and dwell."""
    return venues.daily_report(positions_of(spark, tables_dir, distinct_seq=False),
                               spark.read.parquet(topic_path(tables_dir, "spots")))


def staffing_forecast(spark: SparkSession, tables_dir: str, start: datetime = FORECAST_START) -> DataFrame:
    """Visitors to expect per venue spot and hour of the week from ``start``, next to what came true."""
    return venues.hourly_forecast(positions_of(spark, tables_dir, distinct_seq=False), start)


def payload_text(path: str) -> Column:
    """The string at ``path`` of the payload; null unless the value is one JSON object with a string there."""
    names, kind = path.split("."), T.StringType()
    for name in reversed(names):
        kind = T.StructType([T.StructField(name, kind)])
    found = whole_object(F.col("value"), wrapped(F.col("value"), kind))
    for name in names:
        found = found[name]
    return F.when(sent_as_strings(F.col("value"), {f"$.{path}": found}), found)


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all user tables anew without what users asked to erase; per table the rows erased and kept.

    The new tables lie in a folder of this run under the checkpoint folder.  The
    landed tables stay as they are until their owner puts the new ones in their place.
    """
    sessions = stored(wifi_sessions(spark, tables_dir).select("sessionId", "username", "clientMac"), "erase_users")
    lists = wifi.erasure_lists(sessions, spark.read.parquet(topic_path(tables_dir, "erasure_requests")))
    tables = {
        SIGNUPS: (lists["accounts"], [F.col("key"), payload_text("username")]),
        SESSION_ACTIVITY: (lists["sessions"], [F.col("sessionId")]),
        SIGHTINGS: (lists["devices"], [wifi.plain_mac(F.col("key")), wifi.plain_mac(payload_text("device.clientMac"))]),
        POSITIONS: (lists["devices"], [wifi.plain_mac(F.col("key")),
                                       wifi.plain_mac(payload_text("deviceDetectedEvent.device.clientMac"))]),
    }
    folder, report = run_folder(spark, "erased"), []
    for topic, (erase, names) in tables.items():
        raw = read_activity(spark, tables_dir) if topic == SESSION_ACTIVITY else read_topic(spark, tables_dir, topic)
        wifi.without_erased(raw, erase, names).write.parquet(topic_path(folder, topic))
        kept = spark.read.schema(raw.schema).parquet(topic_path(folder, topic)).count()
        report.append((topic, raw.count() - kept, kept))
    return spark.createDataFrame(report, "topic string, erased long, kept long")
