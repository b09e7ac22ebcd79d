"""Raw topics landed as tables of ``(key, value, seq, arrived)``.

A topic is read from a Parquet file or directory, in batch or as a stream,
or from Kafka as a stream.
Landing is at-least-once, so a record may be stored twice with the same
``seq``; such copies are identical in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import ENVELOPE


def topic_path(tables_dir: str, topic: str) -> str:
    """Location of a landed topic inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{topic}.parquet"


def read_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Read a landed topic in batch with the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(topic_path(tables_dir, topic))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a Parquet file or directory.

    The file source needs a directory or a glob; a character class on the last
    letter turns a single file into a glob that matches only itself.
    """
    return path[:-1] + f"[{path[-1]}]" if path.endswith(".parquet") else path


def stream_topic(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed topic as a stream of new files, oldest first."""
    reader = spark.readStream.schema(ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


# Offsets of one Kafka partition stay below 2**40, so partition and offset
# pack into one BIGINT record id.
KAFKA_OFFSET_BITS = 40


def from_kafka_rows(kafka: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source as topic rows ``(key, value, seq, arrived)``.

    Key and value are decoded as UTF-8 text and ``arrived`` is the record's
    timestamp.  ``seq`` packs the partition above the offset, so it is unique
    per record; Kafka keeps every record of a key in one partition, so it
    orders each key's records as they arrived, which is the order the
    settings fold and the first-seen counters rely on.
    """
    seq = (F.shiftleft(F.col("partition").cast("long"), KAFKA_OFFSET_BITS)
           + F.col("offset").cast("long"))
    return kafka.select(F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"),
                        seq.alias("seq"), F.col("timestamp").alias("arrived"))


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                starting_offsets: str = "earliest") -> DataFrame:
    """Read a Kafka topic as a stream of topic rows.

    Needs Spark's Kafka connector on the classpath.  Every stream job takes
    its raw input as a DataFrame, so this stands in for ``stream_topic``.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return from_kafka_rows(raw)


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``: landing copies are identical, so any copy will do.

    This shuffles by ``seq``, which is nearly unique, so the work spreads evenly
    whatever the skew of the record keys.  Project to the needed columns first
    to keep the shuffle narrow.
    """
    return df.dropDuplicates(["seq"])
