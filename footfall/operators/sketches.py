"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Each estimate is a mergeable sketch aggregated with partial aggregation, so
its memory per group is fixed by its parameters, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.timebuckets import epoch_window_start

# HyperLogLog register counts (log2): about 0.4% and 0.8% relative error.
TOTAL_LG_K = 16
DAILY_LG_K = 14
# Rank accuracy of the quantile summaries: a rank error of at most n / 1000.
QUANTILE_ACCURACY = 1000
# Heavy hitters: keys reported, items tracked by the frequent-items sketch,
# and the share at which a key is reported.
HEAVY_HITTER_K = 200
HEAVY_HITTER_TRACKED = 10000
HEAVY_HITTER_SHARE = 0.0075


def approx_distinct_keys(df: DataFrame, lg_k: int = TOTAL_LG_K) -> DataFrame:
    """One row: ``devices_estimate``, a HyperLogLog estimate of the distinct keys."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k))
                  .cast("double").alias("devices_estimate"))


def approx_distinct_keys_per_day(df: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """``window_start``, ``devices_estimate`` per UTC day of sighting time."""
    return (df.groupBy(epoch_window_start("seenEpoch", "day").alias("window_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k))
                 .cast("double").alias("devices_estimate")))


def rssi_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per sensor: exact record count and approximate 10th, 50th and 90th rssi percentiles."""
    q = F.percentile_approx("rssi", [0.1, 0.5, 0.9], accuracy)
    return (df.groupBy("sensorName")
            .agg(F.count(F.lit(1)).alias("sightings"), q.alias("q"))
            .select("sensorName", "sightings",
                    F.col("q")[0].cast("int").alias("p10"),
                    F.col("q")[1].cast("int").alias("p50"),
                    F.col("q")[2].cast("int").alias("p90")))


def heavy_hitters(df: DataFrame, share: float = HEAVY_HITTER_SHARE, k: int = HEAVY_HITTER_K,
                  tracked: int = HEAVY_HITTER_TRACKED) -> DataFrame:
    """Keys holding at least about ``share`` of all rows, with their estimated share.

    One aggregation computes the exact row count and a frequent-items sketch
    of the keys; the sketch's count error is a small fraction of the rows,
    far below the reporting threshold.
    """
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.expr(f"approx_top_k(key, {k}, {tracked})").alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    est = F.col("t.count") / F.col("n")
    return (items.select(F.col("t.item").alias("key"), est.cast("double").alias("share_estimate"))
            .where(F.col("share_estimate") >= F.lit(share)))
