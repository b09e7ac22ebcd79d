"""Stored tables kept current by merging new records into them.

A stored table is a folder of versions, each a complete Parquet copy of the
table in a folder named after its version number and a unique attempt token.
A version becomes visible when Spark's ``_SUCCESS`` marker is written, so
readers never see a half-written version, and a merge that is run again for a
version already committed is skipped, which makes replays after a failure
idempotent.  A failed attempt is left where it is and ignored; nothing is
ever overwritten or removed, and old versions stay as the table's history.

The merges themselves are plain Spark jobs: the stored rows and the new rows
are unioned and reduced per key, so they distribute like any aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_WIDTH = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return {}
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        number = name[2:].split("-", 1)[0]
        if name.startswith("v=") and number.isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.setdefault(int(number), status.getPath().toString())
    return out


def committed_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions of a stored table: version number to its folder."""
    return _committed(spark, root)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a stored table, oldest first."""
    return sorted(_committed(spark, root))


def new_attempt_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:0{VERSION_WIDTH}d}-{uuid.uuid4().hex}"


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """The latest committed version, or an empty table of ``schema``."""
    versions = _committed(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[max(versions)])


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the latest committed version, or -1 for an empty table."""
    return max(_committed(spark, root), default=-1)


def commit(spark: SparkSession, root: str, version: int, df: DataFrame, by: list[str] | None = None) -> bool:
    """Write ``df`` as ``version``, divided by the columns ``by``, unless that version is already committed."""
    fs, hpath, jvm = _fs(spark, f"{root.rstrip('/')}/v={version:0{VERSION_WIDTH}d}-*/_SUCCESS")
    if fs.globStatus(hpath):
        return False
    df.write.mode("errorifexists").partitionBy(*by or []).parquet(new_attempt_path(root, version))
    return True


@contextmanager
def stored_meanwhile(spark: SparkSession, root: str, rows: DataFrame, by: list[str] | None = None) -> Iterator[DataFrame]:
    """``rows``, computed once and read from disk for as long as the ``with`` block runs.

    They lie in a new folder under ``root``, which is removed at the end, divided by the
    columns ``by``: who asks for some values of these reads only their rows.
    """
    fs, folder, _ = _fs(spark, f"{root.rstrip('/')}/{uuid.uuid4().hex}")
    try:
        rows.write.option("compression", "zstd").partitionBy(*by or []).parquet(folder.toString())
        yield spark.read.schema(rows.schema).parquet(folder.toString())
    finally:
        fs.delete(folder, True)


@dataclass(frozen=True)
class StoredTable:
    """A table kept current by adding rows, which are reduced when it is read.

    Each addition is stored as a delta of its own under a growing version number, so
    it costs work in proportion to its rows, not to the table.  After ``compact_every``
    deltas the table is reduced into a new base, which bounds what readers merge.
    ``reduce`` must give the same result whether it is applied once to all rows or
    again to rows it has reduced before, in any order.
    """

    path: str
    schema: T.StructType
    reduce: Callable[[DataFrame], DataFrame]
    compact_every: int = 100

    @property
    def deltas(self) -> str:
        return f"{self.path.rstrip('/')}/deltas"

    @property
    def bases(self) -> str:
        return f"{self.path.rstrip('/')}/bases"

    def version(self, spark: SparkSession) -> int:
        """Number of the latest addition, or -1 before the first."""
        return current_version(spark, self.deltas)

    def rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table as of version ``upto``, the latest when None."""
        def within(versions: dict[int, str]) -> dict[int, str]:
            return {v: p for v, p in versions.items() if upto is None or v <= upto}

        bases, deltas = within(committed_paths(spark, self.bases)), within(committed_paths(spark, self.deltas))
        base = max(bases, default=-1)
        paths = [bases[v] for v in bases if v == base] + [p for v, p in sorted(deltas.items()) if v > base]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return self.reduce(spark.read.schema(self.schema).parquet(*paths)).select(*self.schema.names)

    def add(self, spark: SparkSession, version: int, rows: DataFrame) -> None:
        """Add ``rows`` as ``version``, once: a version that is already there is left as it is."""
        commit(spark, self.deltas, version, self.reduce(rows.select(*self.schema.names)).select(*self.schema.names))
        since = [v for v in committed_versions(spark, self.deltas) if current_version(spark, self.bases) < v <= version]
        if len(since) >= self.compact_every:
            commit(spark, self.bases, version, self.rows(spark, upto=version))


def add_new_records(spark: SparkSession, table: StoredTable, records: DataFrame,
                    rows_of: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Add what ``rows_of`` makes of the records that arrived since the last call.

    The table's version is the largest ``seq`` it has taken in, so only records after
    it are read.
    """
    new = records.where(F.col("seq") > table.version(spark))
    last = new.agg(F.max("seq")).first()[0]
    if last is not None:
        table.add(spark, last, rows_of(new.where(F.col("seq") <= last)))


def claim(spark: SparkSession, checkpoint: str, *outputs: str) -> None:
    """Tie output tables to the checkpoint of the stream that writes them.

    Batches are numbered by the checkpoint.  A new checkpoint would start again at 0
    and take the first batches for written ones, so it is refused.
    """
    fs, folder, jvm = _fs(spark, checkpoint)

    def owners(path) -> list[str]:
        return [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("run-")] if fs.exists(path) else []

    own = owners(folder) or [f"run-{uuid.uuid4().hex}"]
    paths = [folder, *[jvm.org.apache.hadoop.fs.Path(output) for output in outputs]]
    for path in paths[1:]:
        if set(owners(path)) - {own[0]}:
            raise ValueError(f"{path.toString()} was written from another checkpoint than {checkpoint}; "
                             "restore that checkpoint or choose a new output folder")
    for path in paths:
        fs.create(jvm.org.apache.hadoop.fs.Path(path, own[0]), True).close()


def latest_per_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """The row with the largest seq per key: a newer record replaces an older one."""
    return (df.groupBy("key").agg(F.max_by(F.struct("seq", *columns), "seq").alias("r"))
            .select("key", "r.*"))


LATEST_POSITION = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("position", T.StringType()),
    T.StructField("sensorName", T.StringType()),
    T.StructField("spotId", T.StringType()),
    T.StructField("seenEpoch", T.IntegerType()),
])


def latest_position_table(path: str) -> StoredTable:
    """Each key's most recently arrived position record: one is replaced only by a larger seq."""
    return StoredTable(path, LATEST_POSITION, lambda rows: latest_per_key(rows, LATEST_POSITION.names[2:]))


def read_all_committed(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every committed version of an append-style table, with its ``version`` number."""
    paths = _committed(spark, root).values()
    if not paths:
        return spark.createDataFrame([], schema).withColumn("version", F.lit(None).cast("int"))
    # Folders are named like partitions, so that a version, and any columns it is divided by, are found by name.
    rows = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    number = F.split("v", "-")[0] if "v" in rows.columns else F.lit(None)
    return rows.withColumn("version", number.cast("int")).drop("v")
