"""Reproducible sampling of whole groups, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Resolution of the selection draw: a key is kept when its hash falls below
# fraction * _BUCKETS, so fractions are honoured to one part in a billion.
_BUCKETS = 1_000_000_000


def sample_groups(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep every row of each key chosen with probability ``fraction``.

    The draw is a hash of (seed, key), so a key's fate never depends on which partition
    or task sees its rows, and all rows of one key are kept or dropped together. It is a
    projection and a filter: no shuffle.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_BUCKETS))
    return df.where(F.col(key).isNotNull() & (draw < F.lit(int(round(fraction * _BUCKETS)))))
