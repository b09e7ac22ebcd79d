"""Jobs that decode the raw topics and report on their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.jsonchecks import is_json_object, sent_as_strings
from footfall.functions.timebuckets import epoch_day
from footfall.functions.zones import zone_code
from footfall.operators.quality import (
    arrival_lag_profile as lag_profile_of, key_anomalies, landing_copies, redeliveries,
    reject_summary as summary_of, tagged_rejects, union_all,
)
from footfall.plans import inputs
from footfall.schemas import POSITIONS, SETTINGS, SIGHTINGS, SIGNUPS, TOPICS
from footfall.sources.decode import (
    parse_once, reject_positions, reject_settings, reject_sightings, reject_signups,
)
from footfall.session import run_folder
from footfall.sources.sinks import write_one_per_seq, write_quarantine
from footfall.sources.topics import one_per_seq, read_topic

REJECTORS = {
    SIGHTINGS: reject_sightings,
    POSITIONS: reject_positions,
    SETTINGS: reject_settings,
    SIGNUPS: reject_signups,
}


def decode_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sign-ups as typed rows, one per seq; rejects go to a quarantine table."""
    raw = read_topic(spark, tables_dir, SIGNUPS)
    write_quarantine(reject_signups(raw), f"{run_folder(spark, 'decode_signups')}/quarantine")
    return one_per_seq(inputs.signups(spark, tables_dir))


def location_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid sighting's country location in the newest payload form."""
    cl = F.col("countryLocation")
    s = inputs.sightings(spark, tables_dir).select(
        "seq", "key", cl["countryId"].alias("countryId"), cl["stateId"].alias("stateId"),
        cl["cityId"].alias("cityId"), cl["zipCode"].alias("zipCode"), "generation")
    return one_per_seq(s)


def payload_generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sightings per UTC day of sighting and payload generation."""
    s = one_per_seq(inputs.sightings(spark, tables_dir).select("seq", "seenEpoch", "generation"))
    return (s.groupBy(epoch_day("seenEpoch").alias("day"), "generation")
            .agg(F.count(F.lit(1)).alias("sightings")))


def rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the four topics that fails decoding, with topic, seq, key and reason."""
    return union_all([tagged_rejects(REJECTORS[t](read_topic(spark, tables_dir, t)), t)
                      for t in TOPICS])


def reject_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records of the four topics, with topic, seq, key and reason.

    The raw rows of each topic's rejects are written, unchanged and with their
    reason, to a quarantine table per topic; the report is then read from
    those tables, so each topic is decoded once.
    """
    root = run_folder(spark, "reject_bad_records")
    frames = []
    for t in TOPICS:
        path = f"{root}/{t}"
        write_quarantine(REJECTORS[t](read_topic(spark, tables_dir, t)), path)
        frames.append(tagged_rejects(spark.read.parquet(path), t))
    return union_all(frames)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per topic and reason."""
    return summary_of(rejected(spark, tables_dir))


def position_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position record's zone name checked and its numeric code attached."""
    raw = read_topic(spark, tables_dir, POSITIONS).where(is_json_object(F.col("value")))
    schema = T.StructType([T.StructField("position", T.StringType())])
    p = parse_once(raw, schema, "_p").select(
        "seq", "key", F.when(sent_as_strings(F.col("value"), {"$.position": F.col("_p.position")}), F.col("_p.position")).alias("position"))
    code = zone_code("position")
    return one_per_seq(p).select("seq", "key", "position", code.alias("code"),
                                 code.isNotNull().alias("known"))


def landing_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seqs landed more than once in each topic, with their number of copies.

    Also writes a copy of each topic with one row per seq, so later loads can
    start from records that are each stored once.
    """
    root = run_folder(spark, "landing_duplicates")
    for t in TOPICS:
        write_one_per_seq(read_topic(spark, tables_dir, t), f"{root}/{t}.parquet")
    return union_all([landing_copies(read_topic(spark, tables_dir, t).select("seq"), t)
                      for t in TOPICS])


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records their producers sent more than once: same key and payload, new seq."""
    return union_all([redeliveries(read_topic(spark, tables_dir, t), t)
                      for t in (SIGHTINGS, POSITIONS, SIGNUPS)])


def device_key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sightings whose key is not a plain lower-case MAC or differs from clientMac."""
    s = inputs.sightings(spark, tables_dir).select("seq", "key", "clientMac")
    return one_per_seq(key_anomalies(s))


def signup_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sign-ups whose key differs from the payload's username, exactly."""
    u = inputs.signups(spark, tables_dir)
    return one_per_seq(u.where(F.col("key") != F.col("username"))
                       .select("seq", "key", "username"))


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sightings per UTC arrival day and arrival-lag band."""
    s = one_per_seq(inputs.sightings(spark, tables_dir).select("seq", "arrived", "seenEpoch"))
    return lag_profile_of(s)
