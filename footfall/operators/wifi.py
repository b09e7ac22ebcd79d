"""Guest Wi-Fi: sessions from accounting records, and the people behind accounts and devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.joins import broadcast_if_small
from footfall.functions.timebuckets import timestamp_window_start
from footfall.operators.components import connected
from footfall.session import stored

LABELS = ("username", "clientMac", "spotId")
COUNTERS = ("bytesIn", "bytesOut")
MAX_USERS_PER_DEVICE = 20


def _at(name: str) -> Column:
    """The value with its place in the session, where there is a value."""
    return F.when(F.col(name).isNotNull(), F.struct("eventTime", "seq", F.col(name).alias("value")))


def _increase(value: Column, before: Column) -> Column:
    """How much a counter grew; one that is smaller than before has restarted at zero."""
    return F.when(before.isNull() | (value < before), value).otherwise(value - before)


def sessions(activity: DataFrame) -> DataFrame:
    """One row per ``sessionId``: who used which device where, from when until when, and how much data.

    Records are taken in order of ``eventTime``, ties by ``seq``, whatever order
    they arrived in.  ``username``, ``clientMac`` and ``spotId`` are the last
    values that are not null.  Landing copies stand side by side in that order and
    add nothing, so they need no removal.  A session is first summed up by hour,
    then over its hours, so one that never ends burdens no task.
    """
    hour = Window.partitionBy("sessionId", "hour").orderBy("eventTime", "seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = activity.withColumn("hour", timestamp_window_start("eventTime", "hour"))
    for name in COUNTERS:
        before = F.last(name, ignorenulls=True).over(hour)
        rows = rows.withColumn(f"{name}_more", F.when(before.isNotNull(), _increase(F.col(name), before)))
    hours = rows.groupBy("sessionId", "hour").agg(
        F.min("eventTime").alias("started"), F.max("eventTime").alias("ended"),
        F.max(F.coalesce(F.col("status") == "STOP", F.lit(False))).alias("closed"),
        *[F.max(_at(name)).alias(name) for name in LABELS + COUNTERS],
        *[F.min(_at(name)).alias(f"{name}_first") for name in COUNTERS],
        *[F.sum(f"{name}_more").alias(f"{name}_more") for name in COUNTERS])
    earlier = Window.partitionBy("sessionId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    for name in COUNTERS:
        before = F.last(F.col(name)["value"], ignorenulls=True).over(earlier)
        hours = hours.withColumn(f"{name}_total", _increase(F.col(f"{name}_first")["value"], before)
                                 + F.coalesce(f"{name}_more", F.lit(0)))
    return hours.groupBy("sessionId").agg(
        *[F.max(name)["value"].alias(name) for name in LABELS],
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.max("closed").alias("closed"),
        *[F.sum(f"{name}_total").alias(name) for name in COUNTERS])


def personal_devices(wifi: DataFrame, max_users: int = MAX_USERS_PER_DEVICE) -> DataFrame:
    """``username, device`` for every device, in lower case, that at most ``max_users`` accounts used."""
    pairs = wifi.select("username", F.lower("clientMac").alias("device")).dropna().distinct()
    personal = pairs.groupBy("device").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") <= max_users)
    return pairs.join(personal, "device", "left_semi").select("username", "device")


def visitors(wifi: DataFrame, max_users: int = MAX_USERS_PER_DEVICE) -> DataFrame:
    """Accounts and devices with the visitor they belong to.

    Accounts that used the same device belong together, through any chain of
    devices.  A device with more than ``max_users`` accounts is shared equipment:
    it links nobody and is left out.  Returns ``kind`` ("user" or "device"),
    ``id``, ``visitor`` (the smallest account of the group), and the group's
    numbers of ``users`` and ``devices``.
    """
    wifi = stored(wifi.select("username", "clientMac").dropna().distinct(), "visitors")
    devices = stored(personal_devices(wifi, max_users), "visitors")
    least = devices.groupBy("device").agg(F.min("username").alias("b"))
    groups = connected(devices.withColumnRenamed("username", "a").join(least, "device").select("a", "b"))
    accounts = (wifi.select("username").distinct().join(groups, F.col("username") == F.col("node"), "left")
                .select("username", F.coalesce("component", "username").alias("visitor")))
    members = accounts.select(F.lit("user").alias("kind"), F.col("username").alias("id"), "visitor").union(
        least.join(accounts, F.col("b") == F.col("username")).select(F.lit("device"), "device", "visitor"))
    sizes = members.groupBy("visitor").agg(
        F.count_if(F.col("kind") == "user").alias("users"), F.count_if(F.col("kind") == "device").alias("devices"))
    return members.join(sizes, "visitor").select("kind", "id", "visitor", "users", "devices")


def signup_conversion(signups: DataFrame, devices: DataFrame, positions: DataFrame) -> DataFrame:
    """Per venue spot its devices, the sign-ups credited to it and their ratio.

    A sign-up (``key``, ``arrived``) is credited to the spot where one of the user's
    ``devices`` was last seen before it, or to null when none was.
    """
    seen = stored(positions.select("key", "spotId", "seenEpoch", "seq"), "signup_conversion")
    owners = signups.select(F.col("key").alias("username"), F.unix_micros("arrived").alias("signed_up")).join(devices, "username")
    before = F.col("seenEpoch").cast("long") * 1_000_000 <= F.col("signed_up")
    last_seen = (seen.withColumn("device", F.lower("key")).join(broadcast_if_small(owners), "device").where(before)
                 .groupBy("username").agg(F.max(F.struct("seenEpoch", "seq", "spotId"))["spotId"].alias("spotId")))
    credited = (signups.select(F.col("key").alias("username")).join(last_seen, "username", "left")
                .groupBy("spotId").agg(F.count(F.lit(1)).alias("signups")))
    spots = seen.groupBy("spotId").agg(F.count_distinct("key").alias("devices"))
    both = spots.select("spotId", "devices", F.lit(0).cast("long").alias("signups")).union(
        credited.select("spotId", F.lit(0).cast("long"), "signups"))
    return (both.groupBy("spotId").agg(F.sum("devices").alias("devices"), F.sum("signups").alias("signups"))
            .withColumn("conversion", F.try_divide(F.col("signups").cast("double"), "devices")))


def plain_mac(mac: Column) -> Column:
    """A MAC without surrounding spaces and in lower case."""
    return F.lower(F.trim(mac))


def erasure_lists(wifi: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """What to erase: ``name, until`` for accounts, sessions and devices of those who asked.

    ``until`` is the account's latest request; only records that arrived by then are
    erased.  A device belongs to an account when no other account ever used it.
    """
    accounts = requests.where("username is not null").groupBy("username").agg(F.max("requested").alias("until"))
    owners = (wifi.select("username", plain_mac(F.col("clientMac")).alias("name")).dropna().groupBy("name")
              .agg(F.min("username").alias("username"), F.max("username").alias("other")).where("username = other"))
    return {"accounts": accounts.select(F.col("username").alias("name"), "until"),
            "sessions": wifi.join(broadcast_if_small(accounts), "username").select(F.col("sessionId").alias("name"), "until"),
            "devices": owners.join(broadcast_if_small(accounts), "username").select("name", "until")}


def without_erased(raw: DataFrame, erase: DataFrame, names: list[Column]) -> DataFrame:
    """The rows of ``raw``, unchanged, that no line of ``erase`` covers by one of their ``names``."""
    erase = broadcast_if_small(erase)
    keys = [f"_name{i}" for i in range(len(names))]
    rows = raw.withColumns(dict(zip(keys, names)))
    for key in keys:
        covered = (F.col(key) == F.col("name")) & (F.col("arrived") <= F.col("until"))
        rows = rows.join(erase, covered, "left_anti")
    return rows.drop(*keys)
