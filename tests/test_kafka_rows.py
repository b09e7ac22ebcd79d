"""Kafka source rows map to topic rows that the decoders and counters read as landed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from footfall.operators.settings import settings_latest
from footfall.sources.decode import decode_settings, decode_signups
from footfall.sources.topics import KAFKA_OFFSET_BITS, from_kafka_rows

# The columns Spark's Kafka source produces.
KAFKA_SOURCE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

T0 = dt.datetime(2024, 3, 4, 8, 0, 0)


def kafka_row(key, value, partition, offset, seconds):
    return (None if key is None else key.encode(), None if value is None else value.encode(),
            "t", partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def test_columns_and_record_ids(spark):
    # Made up for the test: sign-ups from two partitions with the same offsets.
    rows = [kafka_row("Zoë", '{"username": "Zoë"}', 0, 7, 1),
            kafka_row("ana", '{"username": "ana"}', 1, 7, 2),
            kafka_row(None, '{"username": "x"}', 1, 8, 3)]
    topic = from_kafka_rows(spark.createDataFrame(rows, KAFKA_SOURCE))
    assert topic.columns == ["key", "value", "seq", "arrived"]
    got = {r.seq: r for r in topic.collect()}
    assert sorted(got) == [7, (1 << KAFKA_OFFSET_BITS) + 7, (1 << KAFKA_OFFSET_BITS) + 8]
    assert got[7].key == "Zoë" and got[7].value == '{"username": "Zoë"}'
    decoded = decode_signups(topic).collect()
    assert sorted(r.username for r in decoded) == ["Zoë", "ana"]


def test_settings_fold_follows_offsets_within_a_partition(spark):
    # Made up for the test: one sensor's settings, updated and then deleted,
    # and another sensor in a second partition with a higher offset.
    rows = [kafka_row("s1", '{"id": "a", "inEdge": -30}', 3, 10, 1),
            kafka_row("s1", '{"id": "b", "inEdge": -40}', 3, 11, 2),
            kafka_row("s2", '{"id": "c"}', 0, 500, 3),
            kafka_row("s2", None, 0, 501, 4),
            kafka_row("s2", '{"id": "d"}', 0, 502, 5)]
    topic = from_kafka_rows(spark.createDataFrame(rows, KAFKA_SOURCE))
    latest = {r.key: r for r in settings_latest(decode_settings(topic)).collect()}
    assert latest["s1"].id == "b" and latest["s1"].inEdge == -40
    assert latest["s2"].id == "d"
