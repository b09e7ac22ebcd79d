"""Data-quality reports on the raw topics: rejects, landing copies, redeliveries, odd keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.timebuckets import epoch_seconds_fraction, timestamp_day
from footfall.sources.topics import one_per_seq

# A device key in canonical form: six groups of two lower-case hex digits
# joined by colons, and nothing else.
CANONICAL_MAC_PATTERN = r"\A[0-9a-f]{2}(:[0-9a-f]{2}){5}\z"

# Arrival-lag bands in seconds: (name, lower bound inclusive), in order.
LAG_BANDS = [("early", None), ("0-10s", 0), ("10s-10m", 10), ("10m-1h", 600),
             ("1h-1d", 3600), ("over-1d", 86400)]


def tagged_rejects(rejects: DataFrame, topic: str) -> DataFrame:
    """Rejected rows of one topic as (topic, seq, key, reason), one per seq."""
    return one_per_seq(rejects.select(F.lit(topic).alias("topic"), "seq", "key", "reason"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected records per topic and reason (``rejects`` holds one row per topic and seq)."""
    return rejects.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def landing_copies(raw: DataFrame, topic: str) -> DataFrame:
    """Seqs stored in more than one row: (topic, seq, copies)."""
    return (raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(topic).alias("topic"), "seq", "copies"))


def redeliveries(raw: DataFrame, topic: str) -> DataFrame:
    """Records sent more than once: the same key and payload under different seqs.

    Grouping on the full payload text would move every payload through the
    shuffle.  Records are grouped on the key and a SHA-256 digest of the
    payload instead; the few groups with more than one seq are then checked
    on the exact text, so a digest collision can never merge two payloads.
    """
    rows = (raw.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("key", "seq", "arrived", F.sha2("value", 256).alias("digest")))
    candidates = (rows.groupBy("key", "digest")
                  .agg(F.count_distinct("seq").alias("n"))
                  .where(F.col("n") > 1)
                  .select("key", "digest"))
    exact = (raw.where(F.col("key").isNotNull() & F.col("value").isNotNull())
             .withColumn("digest", F.sha2("value", 256))
             .join(candidates, ["key", "digest"], "left_semi")
             .groupBy("key", "value")
             .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                  F.count_distinct("seq").alias("deliveries"),
                  F.min("arrived").alias("a0"), F.max("arrived").alias("a1"))
             .where(F.col("deliveries") > 1))
    lag = F.floor((F.unix_micros("a1") - F.unix_micros("a0")) / F.lit(1_000_000))
    return exact.select(F.lit(topic).alias("topic"), "key", "first_seq", "last_seq",
                        "deliveries", lag.cast("long").alias("lag_seconds"))


def key_anomalies(sightings: DataFrame) -> DataFrame:
    """Sightings whose key is not a canonical MAC or differs from the payload's clientMac."""
    canonical = F.coalesce(F.col("key").rlike(CANONICAL_MAC_PATTERN), F.lit(False))
    matches = F.coalesce(F.col("key") == F.col("clientMac"), F.lit(False))
    return (sightings.select("seq", "key", "clientMac", canonical.alias("canonical"),
                             matches.alias("matches"))
            .where(~F.col("canonical") | ~F.col("matches")))


def lag_band(lag) -> F.Column:
    """Name of the arrival-lag band of a lag in seconds."""
    expr = F.when(lag < F.lit(0), F.lit("early"))
    for (name, lo), (_, hi) in zip(LAG_BANDS[1:-1], LAG_BANDS[2:]):
        expr = expr.when(lag < F.lit(hi), F.lit(name))
    return expr.otherwise(F.lit(LAG_BANDS[-1][0]))


def arrival_lag_profile(sightings: DataFrame) -> DataFrame:
    """Sightings per UTC arrival day and lag band (arrival minus sighting time)."""
    lag = epoch_seconds_fraction("arrived") - F.col("seenEpoch").cast("double")
    return (sightings.groupBy(timestamp_day("arrived").alias("day"), lag_band(lag).alias("band"))
            .agg(F.count(F.lit(1)).alias("sightings")))
