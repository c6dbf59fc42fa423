"""Keep one version of each keyed row: the one from the latest fetch.

Overlapping fetch windows and replays return the same point or event again.
The exported tables hold one row per key whose values come from the fetch
with the latest ``fetched_at``, ties broken by the highest ``request_id``.

This is a grouped ``max_by`` over a struct, planned as a sort-based
aggregate with a map-side partial step: repeats are collapsed inside each
input partition before the shuffle, and the shuffle is keyed on the full
row key, so no single key holds more than its own repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_ORDER = ("fetched_at", "request_id")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FETCH_ORDER,
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (then ``tiebreak``) values."""
    values = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in (*order, *tiebreak)])
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), ordering).alias("_latest"))
            .select(*keys, *[F.col("_latest")[c].alias(c) for c in values]))
