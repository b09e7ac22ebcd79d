"""The sensor-settings log: current table, validity intervals and enrichment.

The log is compacted by key: a record replaces the previous one for its key
whole, and a null payload deletes the key.  Sightings are matched to the
setting filed under their ``sensorName``, exactly, either as it stands now
(latest) or as it stood when the sighting arrived (as-of).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.joins import broadcast_if_small
from footfall.functions.zones import classify
from footfall.operators.tables import StoredTable
from footfall.schemas import DEFAULT_SETTING, EDGE_FIELDS, SETTING_FIELDS

SETTING_COLUMNS = list(SETTING_FIELDS)

# Decoded settings records as they are stored.
SETTING_RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("deleted", T.BooleanType()),
    *[T.StructField(name, T.IntegerType() if name in EDGE_FIELDS else T.StringType()) for name in SETTING_FIELDS],
])


def last_record_per_key(decoded_settings: DataFrame) -> DataFrame:
    """The valid record with the largest seq per key, deletions included.

    This is the compacted state of the log; applying it again to a newer
    batch of records with ``union`` gives the same result as folding the
    whole log, so it doubles as the stored state of the current table.
    """
    cols = ["seq", "arrived", "deleted"] + SETTING_COLUMNS
    return (decoded_settings
            .groupBy("key")
            .agg(F.max_by(F.struct(*cols), "seq").alias("r"))
            .select("key", "r.*"))


def current_settings_table(path: str) -> StoredTable:
    """The last record per key, deletions included, so that no older record brings a deleted key back."""
    return StoredTable(path, SETTING_RECORD, last_record_per_key)


def settings_log_table(path: str) -> StoredTable:
    """All valid records of the log, typed, each once."""
    return StoredTable(path, SETTING_RECORD, lambda rows: rows.dropDuplicates(["key", "seq"]))


def settings_latest(decoded_settings: DataFrame) -> DataFrame:
    """One live setting per sensor key after all updates and deletions.

    The last record per key wins even when it is a deletion, in which case
    the key has no row; deletions are dropped only after picking the last.
    """
    return (last_record_per_key(decoded_settings)
            .where(~F.col("deleted"))
            .select("key", "seq", "arrived", *SETTING_COLUMNS))


def settings_history(decoded_settings: DataFrame) -> DataFrame:
    """Validity intervals of each setting version.

    A version is in force from its ``arrived`` (``valid_from``) until the
    ``arrived`` of the next valid record of the same key in seq order, update
    or deletion (``valid_to``), or for good when none follows.  Two records of
    one key sharing an arrival time leave the earlier one an empty interval.  A
    record that arrived before one with a smaller seq takes that one's arrival,
    so the intervals of a key never overlap.
    """
    w = Window.partitionBy("key").orderBy("seq")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (decoded_settings
            .dropDuplicates(["key", "seq"])
            .withColumn("arrived", F.max("arrived").over(so_far))
            .withColumn("valid_to", F.lead("arrived").over(w))
            .where(~F.col("deleted"))
            .select("key", "seq", F.col("arrived").alias("valid_from"), "valid_to",
                    *SETTING_COLUMNS))


def _with_setting(joined: DataFrame, matched: Column) -> DataFrame:
    out = joined.withColumn("matched", matched)
    for name in SETTING_COLUMNS:
        out = out.withColumn(name, F.when(matched, F.col(f"_s_{name}"))
                             .otherwise(F.lit(DEFAULT_SETTING[name])))
    return out.drop(*[c for c in out.columns if c.startswith("_s_")])


def _prefixed(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"_s_{c}") for c in keep])


def enrich_with_latest(sightings: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach to each sighting the current setting of its sensor, or the defaults.

    Adds ``matched`` and the setting columns.  Exactly one row per sighting:
    the current table has one row per key.  The settings side is broadcast
    when its size allows.
    """
    s = broadcast_if_small(_prefixed(latest, ["key"] + SETTING_COLUMNS))
    joined = sightings.join(s, sightings["sensorName"] == s["_s_key"], "left")
    return _with_setting(joined, F.col("_s_key").isNotNull())


def enrich_with_setting_asof(sightings: DataFrame, history: DataFrame) -> DataFrame:
    """Attach to each sighting the setting in force when it arrived, or the defaults.

    A left equi-join on the sensor key with the validity interval as an extra
    condition.  Intervals of one key do not overlap, so each sighting keeps
    exactly one row.  The history is broadcast when its size allows;
    otherwise both sides shuffle on the sensor key.
    """
    h = broadcast_if_small(_prefixed(history, ["key", "valid_from", "valid_to"] + SETTING_COLUMNS))
    cond = ((sightings["sensorName"] == h["_s_key"])
            & (h["_s_valid_from"] <= sightings["arrived"])
            & (h["_s_valid_to"].isNull() | (sightings["arrived"] < h["_s_valid_to"])))
    joined = sightings.join(h, cond, "left")
    return _with_setting(joined, F.col("_s_key").isNotNull())


def with_position(enriched: DataFrame, name: str = "position") -> DataFrame:
    """Classify each enriched sighting into its zone from its rssi and edges."""
    return enriched.withColumn(name, classify("rssi", *EDGE_FIELDS))


def unordered_edges(latest: DataFrame) -> DataFrame:
    """Live settings whose edges are not strictly descending, with the zones they lose.

    With first-match classification LIMIT is reachable only when
    ``limitEdge < inEdge``, and OUT only when ``outEdge`` is below both.
    """
    ie, le, oe = F.col("inEdge"), F.col("limitEdge"), F.col("outEdge")
    return (latest.where(~((ie > le) & (le > oe)))
            .select("key", "inEdge", "limitEdge", "outEdge",
                    (le < ie).alias("limit_reachable"),
                    ((oe < ie) & (oe < le)).alias("out_reachable")))
