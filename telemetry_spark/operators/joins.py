"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast on request; larger ones take a shuffled join.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Used for configuration tables (rules, catalogs, listings) whose size is
    not promised.  Beyond the bound an equi-join is shuffled, unless adaptive
    execution turns it into a broadcast at runtime.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
