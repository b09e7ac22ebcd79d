"""Sightings and position records as typed tables, stored by the UTC day of the sighting.

Reports that read these tables parse no JSON, and one on a few days reads only those.
A load takes in what no earlier load had, whatever order records land in and however
often, so it can be repeated at any time.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.timebuckets import epoch_day, timestamp_day
from footfall.operators.seen import seen_table, seqs_of, unseen
from footfall.operators.tables import commit, read_all_committed
from footfall.plans.presence_jobs import typed_rows
from footfall.schemas import POSITIONS, SIGHTINGS
from footfall.session import job_folder
from footfall.sources.decode import decode_positions, decode_sightings, reject_positions, reject_sightings
from footfall.sources.topics import one_per_seq, read_topic, topic_path

# How each topic is read, and the columns of its typed table.
READERS = {SIGHTINGS: (decode_sightings, reject_sightings, ()), POSITIONS: (decode_positions, reject_positions, ("position",))}
REJECT = "key string, value string, seq long, arrived timestamp, reason string"
TYPED = ("key string, seq long, arrived timestamp, sensorName string, spotId string, rssi int, seenEpoch int, clientMac string, "
         "manufacturer string, countryId string, stateId string, cityId string, zipCode string, generation int")


def _folder(spark: SparkSession, tables_dir: str, topic: str) -> str:
    return job_folder(spark, "daily_tables", topic_path(tables_dir, topic))


def load_topic(spark: SparkSession, tables_dir: str, topic: str) -> None:
    """Store the records of a topic that are not stored yet; rejected ones go to a quarantine table."""
    decode, reject, more = READERS[topic]
    root = _folder(spark, tables_dir, topic)
    seen = seen_table(f"{root}/seen")
    load = seen.version(spark) + 1
    new = unseen(spark, seen, read_topic(spark, tables_dir, topic))
    rows = typed_rows(decode(new), *more).withColumn("day", epoch_day("seenEpoch"))
    # Rows of a day lie together, a task per day or, for busy days, as many as their size asks for.
    commit(spark, f"{root}/records", load, rows.hint("rebalance", "day"), by=["day"])
    commit(spark, f"{root}/rejects", load, one_per_seq(reject(new)).select("key", "value", "seq", "arrived", "reason"))
    # What was stored counts as loaded, so a load that stopped halfway is completed by the next.
    stored = [read_all_committed(spark, f"{root}/{name}", "seq long").where(F.col("version") == load).select("seq")
              for name in ("records", "rejects")]
    seen.add(spark, load, seqs_of(stored[0].union(stored[1])))


def daily_records(spark: SparkSession, tables_dir: str, topic: str, first: date | None = None,
                  last: date | None = None) -> DataFrame:
    """The typed records of a topic as last loaded, of the days from ``first`` to ``last``."""
    schema = TYPED + (", position string" if topic == POSITIONS else "") + ", day date"
    rows = read_all_committed(spark, f"{_folder(spark, tables_dir, topic)}/records", schema).drop("version")
    bounds = [F.col("day") >= F.lit(first)] * (first is not None) + [F.col("day") <= F.lit(last)] * (last is not None)
    return reduce(DataFrame.where, bounds, rows)


def load_daily_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both topics; per topic and UTC day of arrival, the rows landed and what became of them."""
    reports = []
    for topic in READERS:
        load_topic(spark, tables_dir, topic)
        parts = {"landed": read_topic(spark, tables_dir, topic), "stored": daily_records(spark, tables_dir, topic),
                 "rejected": read_all_committed(spark, f"{_folder(spark, tables_dir, topic)}/rejects", REJECT)}
        days = reduce(DataFrame.unionByName, [rows.select(
            timestamp_day("arrived").alias("arrival_day"), *[F.lit(int(name == part)).alias(name) for name in parts])
            for part, rows in parts.items()])
        reports.append(days.groupBy(F.lit(topic).alias("topic"), "arrival_day").agg(
            *[F.sum(name).alias(name) for name in parts]))
    return reports[0].unionByName(reports[1]).select(
        "topic", "arrival_day", "landed", (F.col("landed") - F.col("rejected") - F.col("stored")).alias("copies"), "rejected", "stored")
