"""Tables kept between the steps of an operator, and the groups that links form."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from footfall.operators.components import connected
from footfall.session import checkpointed, run_folder, stored

__all__ = ["checkpointed", "connected", "stored", "stored_by"]


def stored_by(rows: DataFrame, key: str, job: str) -> DataFrame:
    """As ``stored``, in buckets of ``key``: later joins on it leave these rows where they are."""
    spark = rows.sparkSession
    name, buckets = f"stored_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.write.bucketBy(buckets, key).option("compression", "zstd").option("path", run_folder(spark, job))
     .format("parquet").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # takes the name out of the catalog; the files of a table with a path stay
    return table
