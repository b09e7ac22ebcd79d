"""Bounded-memory estimates over the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.sketches import (
    approx_distinct_keys, approx_distinct_keys_per_day, heavy_hitters, rssi_quantiles,
)
from footfall.plans import inputs
from footfall.sources.topics import one_per_seq


def approx_unique_devices_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated all-time distinct devices in the position records."""
    return approx_distinct_keys(inputs.positions(spark, tables_dir).select("key"))


def approx_daily_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per UTC day of sighting time."""
    return approx_distinct_keys_per_day(inputs.positions(spark, tables_dir)
                                        .select("key", "seenEpoch"))


def approx_rssi_quantiles_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th rssi percentiles per sensor."""
    s = one_per_seq(inputs.sightings(spark, tables_dir).select("seq", "sensorName", "rssi"))
    return rssi_quantiles(s)


def heavy_hitter_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device keys holding a large share of all valid sightings, with that share."""
    s = one_per_seq(inputs.sightings(spark, tables_dir).select("seq", "key"))
    return heavy_hitters(s)
