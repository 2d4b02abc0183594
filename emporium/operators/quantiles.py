"""Exact lower quantiles of integer values per key without holding a whole
group in one task.

A quantile aggregate buffers every distinct value of a group, so a key with a
third of the rows would sit in one task's memory.  Here values are counted in
two levels: per (key, coarse bucket) first, where running counts over one row
per bucket find the bucket that holds the wanted rank; then per distinct value
inside that bucket only, which holds at most ``width`` distinct integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float, out: str,
                   width: int = 3600) -> DataFrame:
    """keys, out: the value at position ceil(q * n) of each key's ascending
    non-NULL integer values (n of them); keys without values are absent."""
    keys = list(keys)
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("long").alias("v"))
    v = v.withColumn("b", F.floor(F.col("v") / width))
    per_bucket = v.groupBy(*keys, "b").agg(F.count("*").alias("c"))
    w = Window.partitionBy(*keys).orderBy("b")
    ranked = per_bucket.select(
        *keys, "b", "c",
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("c").over(Window.partitionBy(*keys)).alias("n"),
    ).withColumn("target", F.greatest(F.ceil(F.col("n") * q), F.lit(1)).cast("long"))
    hit = ranked.where((F.col("upto") - F.col("c") < F.col("target")) & (F.col("target") <= F.col("upto"))).select(
        *keys, "b", (F.col("target") - (F.col("upto") - F.col("c"))).alias("inside")
    )
    values = v.join(hit, keys + ["b"], "left_semi").groupBy(*keys, "b", "v").agg(F.count("*").alias("c"))
    wv = Window.partitionBy(*keys, "b").orderBy("v")
    cum = values.join(hit, keys + ["b"]).select(
        *keys, "v", "c", "inside", F.sum("c").over(wv.rowsBetween(Window.unboundedPreceding, 0)).alias("upto")
    )
    return cum.where((F.col("upto") - F.col("c") < F.col("inside")) & (F.col("inside") <= F.col("upto"))).select(
        *keys, F.col("v").alias(out)
    )
