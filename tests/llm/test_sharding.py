"""Shards stay under the limit, agree with their sums and split only where they must."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketrecon.llm import sharding
from tests.llm.tables import docs, odd_rows, prose


def test_shards_fit_and_buckets_partition_the_hash_space(spark):
    rng = random.Random(2)
    table = docs(spark, [(i, prose(rng, rng.randrange(1, 40))) for i in range(4000)])
    limit = 2000
    placed = sharding.shard(table, limit)
    sums = placed.groupBy("shard").agg(F.sum("n_bytes").alias("b"), F.max("shard_bytes").alias("said")).collect()
    assert placed.count() == 4000
    assert all(r.b == r.said <= limit for r in sums)
    bytes_of = {r["shard"]: r.b for r in sums}
    names = sorted(bytes_of)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # A shard's parent bucket was over the limit, or it would not have been split.
    for name in names:
        assert sum(b for n, b in bytes_of.items() if n.startswith(name[:-1])) > limit


def test_small_table_is_one_shard_and_long_text_stands_alone(spark):
    table = docs(spark, odd_rows()).selectExpr("*", "1 as row", "'x' as shard", "2 as entry", "3 as bucket_10")
    assert {r["shard"] for r in sharding.shard(table).select("shard").collect()} == {""}
    placed = sharding.shard(table, 5000).select("row.doc_id", "shard", "shard_bytes").collect()
    (long,) = [r for r in placed if r.doc_id == 4]
    assert len([r for r in placed if r["shard"] == long["shard"]]) == 1 and long.shard_bytes > 5000
    out = sharding.sharded_documents(table)
    assert len(set(out.columns)) == len(out.columns) and out.count() == 9
    assert sharding.shard(table.limit(0)).count() == 0
