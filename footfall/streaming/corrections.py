"""Devices per zone and hour, published soon after the hour and corrected by late records.

An hour is published once, ten minutes after its end by the clock of the topic, the
latest arrival so far.  Whatever changes it later goes to a table of corrections, so the
published counts plus all corrections are always the counts over all records read.

The stream keeps one row per hour and device: the closest zone among the records that
arrived in time and among all.  Taking the closer of two zones gives the same result in
any order and however often a record is read, so neither batch boundaries nor copies
nor clocks that run ahead matter, and a device with very many records costs one row per
partition and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.joins import broadcast_if_small
from footfall.functions.timebuckets import epoch_window_start
from footfall.functions.zones import zone_code, zone_name
from footfall.operators.tables import StoredTable, claim, commit, read_all_committed
from footfall.sources.decode import decode_positions, reject_positions
from footfall.streaming.runner import start

GRACE = "1 hour 10 minutes"   # from an hour's start until it is published

ZONES = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("in_time", T.IntegerType()),
    T.StructField("code", T.IntegerType()),
])
CLOCK = T.StructType([T.StructField("latest", T.TimestampType())])
COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("position", T.StringType()),
    T.StructField("devices", T.LongType()),
])


def closing_time() -> Column:
    return F.col("window_start") + F.expr(f"INTERVAL {GRACE}")


def closest_zones(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "key").agg(F.max("in_time").alias("in_time"), F.max("code").alias("code"))


def zone_table(root: str) -> StoredTable:
    return StoredTable(f"{root}/zones", ZONES, closest_zones)


def clock_table(root: str) -> StoredTable:
    return StoredTable(f"{root}/clock", CLOCK, lambda rows: rows.agg(F.max("latest").alias("latest")))


def zones_of(positions: DataFrame) -> DataFrame:
    """Position records as rows of the zone table, not yet reduced."""
    code = zone_code("position")
    return (positions.withColumn("window_start", epoch_window_start("seenEpoch", "hour"))
            .select("window_start", "key", F.when(F.col("arrived") < closing_time(), code).alias("in_time"), code.alias("code")))


def counts_of(zones: DataFrame) -> DataFrame:
    """``published`` and ``devices`` per hour and zone."""
    both = F.array(F.struct(F.col("in_time").alias("code"), F.lit(1).alias("published"), F.lit(0).alias("devices")),
                   F.struct("code", F.lit(0).alias("published"), F.lit(1).alias("devices")))
    return (zones.select("window_start", F.inline(both)).where("code is not null")
            .groupBy("window_start", zone_name("code").alias("position"))
            .agg(F.sum("published").alias("published"), F.sum("devices").alias("devices")))


def start_hourly_presence(spark: SparkSession, raw_stream: DataFrame, root: str, available_now: bool = False,
                          trigger: str = "1 minute") -> StreamingQuery:
    """Keep published counts and corrections under ``root`` current from the position records."""
    zones, clock = zone_table(root), clock_table(root)
    published, corrections, quarantine = f"{root}/published", f"{root}/corrections", f"{root}/quarantine"
    claim(spark, f"{root}/checkpoint", zones.path, clock.path, published, corrections, quarantine)

    def update(batch: DataFrame, batch_id: int) -> None:
        new = zones_of(decode_positions(batch))
        zones.add(spark, batch_id, new)
        clock.add(spark, batch_id, batch.select(F.col("arrived").alias("latest")))
        before, now = (F.lit(clock.rows(spark, version).agg(F.max("latest")).first()[0]).cast("timestamp")
                       for version in (batch_id - 1, batch_id))
        # Hours that this batch closes, and closed ones that it has records of.
        kept = zones.rows(spark, batch_id).where(closing_time() <= now)
        closes = F.coalesce(closing_time() > before, F.lit(True))
        touched = broadcast_if_small(new.select("window_start").distinct())
        counts = counts_of(kept.where(closes).unionByName(kept.where(~closes).join(touched, "window_start", "left_semi"))).persist()
        commit(spark, published, batch_id, counts.where(closes & (F.col("published") > 0))
               .select("window_start", "position", F.col("published").alias("devices")))
        shown = [read_all_committed(spark, table, COUNTS).where(F.col("version") < batch_id).drop("version")
                 for table in (published, corrections)]
        shown = (shown[0].unionByName(shown[1]).join(broadcast_if_small(counts.select("window_start").distinct()), "window_start", "left_semi")
                 .unionByName(counts.where(closes).select("window_start", "position", F.col("published").alias("devices"))))
        change = (counts.select("window_start", "position", "devices")
                  .unionByName(shown.withColumn("devices", -F.col("devices")))
                  .groupBy("window_start", "position").agg(F.sum("devices").alias("devices")))
        commit(spark, corrections, batch_id, change.where("devices <> 0"))
        commit(spark, quarantine, batch_id, reject_positions(batch).select("key", "value", "seq", "arrived", "reason"))
        counts.unpersist()

    return start(raw_stream.writeStream.foreachBatch(update), f"{root}/checkpoint", trigger, available_now)


def hourly_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and zone: ``published``, the devices known in time, ``devices`` over all records, and their difference.

    Told from the records' own arrival times, hours not yet closed included.
    """
    return counts_of(zone_table(root).rows(spark)).select(
        "window_start", "position", "published", (F.col("devices") - F.col("published")).alias("correction"), "devices")


def shown_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per closed hour and zone: the published count and all corrections written so far, added up."""
    tables = [read_all_committed(spark, f"{root}/{name}", COUNTS).drop("version") for name in ("published", "corrections")]
    return (tables[0].unionByName(tables[1]).groupBy("window_start", "position")
            .agg(F.sum("devices").alias("devices")).where("devices <> 0"))
