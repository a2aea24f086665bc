"""Keyed results revised by a stream, kept as a changelog of epochs.

Each micro-batch writes the rows it updated into its own ``_epoch=<id>`` folder,
replacing that folder if the epoch is replayed after a restart, so the log never
holds an epoch twice. The current table is the newest row per key across epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketrecon.sources.storage import list_children
from marketrecon.streaming.state import start_stream


def changelog_writer(path: str):
    """A foreachBatch function that writes each epoch's updated rows to ``path``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_epoch={epoch_id}")

    return write


def run_keyed(
    result: DataFrame, path: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Start an update-mode stream of ``result`` into a changelog at ``path``."""
    writer = (
        result.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    return start_stream(result.sparkSession, writer, available_now, state_partitions)


def current_table(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest row per key across the changelog's epochs."""
    if not any(c.startswith("_epoch=") for c in list_children(spark, path)):
        raise FileNotFoundError(f"no epochs written under {path}")
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])
