"""Session defaults and the shared working folder for checkpoints and staged tables."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins at run time:
# it broadcasts a side whose measured size is small, splits skewed partitions of a
# sort-merge join (hot products, the busiest buyer), and coalesces small shuffle outputs.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every distinct row (no row may be dropped for
    # lateness), so state lives in RocksDB on local disk rather than in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "marketrecon", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Session settings for one block; afterwards the earlier ones hold again."""
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). When no
    folder is configured, a local session gets a fresh local folder for its lifetime. On a
    cluster that is an error, since executors would each write to a disk of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketrecon-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique location under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df`` once: an RDD
    checkpoint runs its job again to write its files unless the data is also cached. The
    table stays in the shared checkpoint folder, so a lost executor never loses it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def at_once(*jobs: Callable[[], object]) -> list:
    """Run jobs that don't need each other at the same time; returns their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def materialize_all(frames: dict[str, DataFrame], purpose: str) -> dict[str, DataFrame]:
    """:func:`materialize` for several tables at once, so that small ones don't wait for each other."""
    staged = at_once(*[partial(materialize, df, f"{purpose}-{name}") for name, df in frames.items()])
    return dict(zip(frames, staged))
