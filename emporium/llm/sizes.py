"""Broadcasts that are made only after their size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(table: DataFrame, most_mb: int = 64) -> DataFrame:
    """``table`` marked for broadcast if it measures at most ``most_mb``, else as it is.

    Give a checkpointed table: measuring reads it once.
    """
    size = table.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(table) if (size or 0) <= most_mb << 20 else table
