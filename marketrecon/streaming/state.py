"""How streams start, and where they keep what they remember of earlier rows."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketrecon.session import settings

# No row may be dropped for lateness, so every distinct row stays in state: on the executors'
# disks, not in their heap. An epoch then saves only what it changed.
_STATE_STORE: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    available_now: bool = True,
    state_partitions: int | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start a stream whose state is in ``state_partitions`` parts (default: as many as shuffles have).

    Every epoch opens and saves all parts, so many small ones cost more than their rows do. The
    first start settles their number and the kind of store; later ones go by the checkpoint.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = _STATE_STORE | ({"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {})
    with settings(spark, conf):
        return writer.start(path)
