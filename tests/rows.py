"""Small raw exports built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def write_exports(frames: dict[str, DataFrame], folder: str) -> str:
    """Write raw exports as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
