"""Turn a document table into sharded training documents.

Each stage takes the documents that its predecessor kept, written and read again as a table:
repetitive texts go, one document of each near-duplicate group stays, documents with benchmark
passages go, sources are mixed to their target weights (a document may then occur up to three
times), and the result is dealt into shards under a byte limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketrecon.llm.decontamination import benchmark_items, drop_contaminated
from marketrecon.llm.mixing import mixed_documents
from marketrecon.llm.repetition import drop_repetitive
from marketrecon.llm.sharding import sharded_documents
from marketrecon.llm.similarity import drop_similar
from marketrecon.llm.words import documents
from marketrecon.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_similar(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharded_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("source mixture", source_mixture),
    ("sharding", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with their shard."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
