"""Size-checked broadcasting.

A side is broadcast only after counting it: below the bound every task gets a
copy and the other side is not shuffled; above it the join stays a shuffled
join, which AQE can still split when a key is skewed. The count is one small
job over the candidate side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if df.count() <= max_rows else df
