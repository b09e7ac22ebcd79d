"""Starting stream queries with a trigger, a checkpoint and a state store."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark) -> None:
    """Keep stream state in RocksDB, which spills to disk instead of holding it on the heap.

    A provider the session already names other than Spark's default is left
    as it is.  The provider is fixed when a checkpoint is first written.
    """
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def start(writer, checkpoint: str, trigger: str | None = None,
          available_now: bool = False) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``.

    ``available_now`` processes what is there and stops (an incremental batch
    run); otherwise ``trigger`` is a processing-time interval such as
    ``"1 second"``.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def observed(query: StreamingQuery, name: str) -> list[dict]:
    """The observed metrics named ``name`` of each recent progress report."""
    out = []
    for p in query.recentProgress:
        metrics = p.observedMetrics if hasattr(p, "observedMetrics") else p.get("observedMetrics")
        if metrics and name in metrics:
            row = metrics[name]
            out.append(row.asDict() if hasattr(row, "asDict") else dict(row))
    return out
