"""Writers: position records and counts back to topic form, quarantine, clean copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def encode_positions(positions: DataFrame) -> DataFrame:
    """Position records as topic rows: the sighting's key, seq and arrival, a JSON value.

    The value is ``{"deviceDetectedEvent": <detection>, "position": <zone>}``
    with null fields written out, so it decodes back to the same record.
    """
    record = F.struct(F.col("event").alias("deviceDetectedEvent"),
                      F.col("position").alias("position"))
    return positions.select("key", F.to_json(record, JSON_KEEP_NULLS).alias("value"),
                            "seq", "arrived")


def encode_counts(counts: DataFrame) -> DataFrame:
    """Counter rows ``(key, count, time)`` with their JSON value ``{"count", "time"}``."""
    return counts.select("key", F.to_json(F.struct("count", "time")).alias("value"),
                         "count", "time")


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected raw rows, unchanged, with their reason, to a quarantine table."""
    rejects.select("key", "value", "seq", "arrived", "reason").write.mode("append").parquet(path)


def write_one_per_seq(raw: DataFrame, path: str) -> None:
    """Write a copy of a landed topic holding one row per seq."""
    raw.dropDuplicates(["seq"]).write.mode("errorifexists").parquet(path)
