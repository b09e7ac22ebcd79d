"""Durable side outputs: quarantine tables, the settings history table, de-duplicated copies."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from footfall.plans import quality_jobs, settings_jobs
from footfall.schemas import SIGNUPS, TOPICS
from footfall.sources.topics import read_topic


def newest_run(spark, job: str) -> str:
    root = spark.conf.get("spark.checkpoint.dir")
    runs = glob.glob(os.path.join(root, "footfall", job, "*"))
    return max(runs, key=os.path.getmtime)


def raw_rows(df):
    return sorted(df.select("key", "value", "seq", "arrived").collect(), key=repr)


def test_reject_quarantine_holds_the_raw_rows_of_every_reject(spark, odd):
    report = quality_jobs.reject_bad_records(spark, odd).collect()
    run = newest_run(spark, "reject_bad_records")
    for topic in TOPICS:
        stored = spark.read.parquet(os.path.join(run, topic))
        assert stored.columns == ["key", "value", "seq", "arrived", "reason"]
        seqs = {r.seq for r in report if r.topic == topic}
        assert {r.seq for r in stored.select("seq").collect()} == seqs
        raw = read_topic(spark, odd, topic).where(F.col("seq").isin(list(seqs)) if seqs
                                                   else F.lit(False))
        assert raw_rows(stored) == raw_rows(raw)


def test_signup_quarantine_is_disjoint_from_decoded_rows(spark, odd):
    decoded = {r.seq for r in quality_jobs.decode_signups(spark, odd).select("seq").collect()}
    stored = spark.read.parquet(os.path.join(newest_run(spark, "decode_signups"), "quarantine"))
    rejected = {r.seq for r in stored.select("seq").collect()}
    every = {r.seq for r in read_topic(spark, odd, SIGNUPS).select("seq").collect()}
    assert rejected and not (rejected & decoded)
    assert rejected | decoded == every


def test_settings_quarantine_has_a_reason_per_row(spark, odd):
    settings_jobs.settings_defaults(spark, odd).collect()
    stored = spark.read.parquet(os.path.join(newest_run(spark, "settings_defaults"), "quarantine"))
    assert stored.count() > 0
    assert stored.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in stored.select("reason").distinct().collect()} <= {
        "null_key", "malformed", "missing_field"}


def test_history_table_equals_the_returned_history(spark, odd):
    returned = sorted(settings_jobs.settings_history(spark, odd).collect(), key=repr)
    stored = spark.read.parquet(os.path.join(newest_run(spark, "settings_history"), "history"))
    assert sorted(stored.collect(), key=repr) == returned


def test_deduplicated_copies_hold_each_seq_once(spark, odd):
    report = quality_jobs.landing_duplicates(spark, odd).collect()
    assert report, "the odd tables carry landing copies"
    run = newest_run(spark, "landing_duplicates")
    for topic in TOPICS:
        copy = spark.read.parquet(os.path.join(run, f"{topic}.parquet"))
        raw = read_topic(spark, odd, topic)
        assert copy.count() == copy.select("seq").distinct().count()
        assert copy.select("seq").distinct().count() == raw.select("seq").distinct().count()
        assert raw_rows(copy.distinct()) == raw_rows(raw.distinct())
