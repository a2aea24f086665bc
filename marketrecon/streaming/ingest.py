"""Streaming cleaning of the order export, and quarantine of malformed amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketrecon.functions.numbers import is_malformed_number
from marketrecon.operators.loaders import load_order_items, load_orders, load_payments
from marketrecon.streaming.state import start_stream


def clean_order_stream(raw: DataFrame) -> DataFrame:
    """The order loader applied to a stream: exact copies are removed across all epochs."""
    return load_orders(raw)


def clean_item_stream(raw: DataFrame) -> DataFrame:
    return load_order_items(raw)


def clean_payment_stream(raw: DataFrame) -> DataFrame:
    return load_payments(raw)


def append_to_table(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table with the exactly-once file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return start_stream(df.sparkSession, writer, available_now, state_partitions, path)


def quarantine_rows(raw: DataFrame, source: str, amount_columns: list[str]) -> DataFrame:
    """One row per stored row and amount column holding malformed money text.

    Stateless: repeated stored rows give repeated quarantine rows, and nothing is held
    back waiting for other rows.
    """
    parts = [
        raw.where(is_malformed_number(c)).select(
            F.lit(source).alias("source"),
            "order_id",
            "exported_at",
            F.lit(c).alias("column_name"),
            F.col(c).alias("raw_value"),
        )
        for c in amount_columns
    ]
    return reduce(DataFrame.unionByName, parts)
