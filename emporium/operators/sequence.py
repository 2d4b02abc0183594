"""Ordered scans within a key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task, so a key holding a third of the rows holds a third of the work.
Here the scan runs in two levels: rows are windowed within (key, bucket),
where the bucket is a coarse, order-preserving slice such as the day; one
summary row per (key, bucket) then carries the last value of each bucket
forward over the buckets of the key, and is joined back.  The second level
works on one row per bucket, not per event.  With many short keys there are
nearly as many buckets as rows, so they are joined back by a merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    value: Column,
    out: str,
    inclusive: bool = False,
    forward: bool = True,
) -> DataFrame:
    """Add ``out``: the nearest non-NULL ``value`` of the same key.

    With ``forward`` it is the latest among the rows before the current one in
    ``order``; otherwise the earliest among the rows after it.  ``inclusive``
    counts the current row too.  ``bucket`` names a column that never
    decreases along ``order`` within a key.  Rows with a NULL key must be
    filtered out beforehand.
    """
    return carry_many(df, keys, order, bucket, [Carry(value, out, forward, inclusive)])


@dataclass(frozen=True)
class Carry:
    """One value to carry: ``value`` becomes column ``out``."""

    value: Column
    out: str
    forward: bool = True
    inclusive: bool = False


def carry_many(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
               carries: Sequence[Carry]) -> DataFrame:
    """Several ``carry_non_null`` scans sharing one partitioning, one summary
    aggregate and one join back."""
    keys = list(keys)
    part = keys + [bucket]
    d = df
    for i, c in enumerate(carries):
        d = d.withColumn(f"__v{i}", c.value)
    w = Window.partitionBy(*part).orderBy(*order)
    across = Window.partitionBy(*keys).orderBy(bucket)
    inner, edges, spread = [], [], []
    for i, c in enumerate(carries):
        v = F.col(f"__v{i}")
        if c.forward:
            frame = w.rowsBetween(Window.unboundedPreceding, 0 if c.inclusive else -1)
            inner.append(F.last(v, ignorenulls=True).over(frame).alias(f"__in{i}"))
            edges.append(F.max_by(v, F.when(v.isNotNull(), F.struct(*order))).alias(f"__e{i}"))
            spread.append(F.last(f"__e{i}", ignorenulls=True).over(
                across.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__c{i}"))
        else:
            frame = w.rowsBetween(0 if c.inclusive else 1, Window.unboundedFollowing)
            inner.append(F.first(v, ignorenulls=True).over(frame).alias(f"__in{i}"))
            edges.append(F.min_by(v, F.when(v.isNotNull(), F.struct(*order))).alias(f"__e{i}"))
            spread.append(F.first(f"__e{i}", ignorenulls=True).over(
                across.rowsBetween(1, Window.unboundedFollowing)).alias(f"__c{i}"))
    summary = d.groupBy(*part).agg(*edges).select(*part, *spread)
    out = d.select("*", *inner).join(summary.hint("merge"), part, "left")
    for i, c in enumerate(carries):
        out = out.withColumn(c.out, F.coalesce(f"__in{i}", f"__c{i}"))
    drop = [f"__{p}{i}" for i in range(len(carries)) for p in ("v", "in", "c")]
    return out.drop(*drop)
