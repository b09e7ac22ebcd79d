"""Joins against small dimension tables with a checked size.

The settings tables are small next to the sightings, but they still grow
with the number of sensors.  They are broadcast only after counting them
against a bound; past the bound the join falls back to a shuffled join on
the equality keys, which adaptive execution may still split when one key is
skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session setting that overrides the row bound for broadcasting.
MAX_BROADCAST_ROWS_CONF = "footfall.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def max_broadcast_rows(spark) -> int:
    value = spark.conf.get(MAX_BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one small job over ``df``.  A streaming DataFrame is
    returned unchanged.
    """
    if df.isStreaming:
        return df
    bound = max_broadcast_rows(df.sparkSession) if max_rows is None else max_rows
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df
