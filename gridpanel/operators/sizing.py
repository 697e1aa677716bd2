"""Size checks that guard broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it holds at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven to have at most ``max_rows`` rows.

    The count runs on the (small) side itself.  Beyond the limit the plain
    DataFrame is returned and Spark falls back to a shuffled join, with AQE
    free to split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
