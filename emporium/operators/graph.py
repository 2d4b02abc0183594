"""Graph operators on edge DataFrames: connected components by contraction, and
pair counting with support pruning.

Iterative jobs cut their lineage every round with a reliable checkpoint in
the session's checkpoint folder, so a lost executor recomputes one round, not
the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import work_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component: the smallest node id reachable from each node.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type (either direction suffices).  Ids only need to be orderable.

    Every node points to its smallest neighbour, pointers are followed to their
    ends, and each tree so found becomes one node of a smaller graph.  A round
    at least halves the nodes that still have edges, so long chains end soon.
    """
    work_root(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    live = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = None
    while not live.isEmpty():
        roots = _tree_roots(live.groupBy("src").agg(F.least("src", F.min("dst")).alias("root")).withColumnRenamed("src", "node"))
        if labels is None:
            labels = roots
        else:
            labels = join_frequent(labels, roots.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root")).checkpoint()
        live = (
            join_frequent(join_frequent(live, roots.toDF("src", "a"), "src"), roots.toDF("dst", "b"), "dst")
            .where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct().checkpoint()
        )
    nodes = nodes.select("node").distinct()
    if labels is None:
        return nodes.withColumn("component", F.col("node"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def _tree_roots(pointers: DataFrame) -> DataFrame:
    """node, root: where the pointers (node, root) lead in the end."""
    pointers = pointers.checkpoint()
    while True:
        ahead = pointers.toDF("root", "next")
        step = join_frequent(pointers, ahead, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")).checkpoint()
        pointers = step.select("node", "root")
        if step.where("moved").isEmpty():
            return pointers


def join_frequent(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", small: int = 200_000, most: int = 1000) -> DataFrame:
    """``rows`` joined to ``table`` (at most one row per ``key``), however many rows share a key.

    A table of up to ``small`` rows is broadcast; give a checkpointed one, since
    its rows are counted first.  Of a larger table only the values of the ``most``
    keys with the most rows are, so that their rows stay where they are and only
    the others are shuffled by key.  ``how`` is "inner" or "left".  Ties are
    settled by key, so a recomputed task makes the same choice.
    """
    if table.count() <= small:
        return rows.join(F.broadcast(table), key, how)
    counts = rows.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1")
    frequent = F.broadcast(counts.orderBy(F.desc("rows"), key).limit(most).select(key))
    known = F.broadcast(table.join(frequent, key, "left_semi"))
    return rows.join(frequent, key, "left_semi").join(known, key, how).unionByName(rows.join(frequent, key, "left_anti").join(table, key, how))


def basket_pairs(items: DataFrame, min_support: int, counts: DataFrame | None = None) -> DataFrame:
    """item_a, item_b (a < b), support: baskets holding both, for pairs with
    support >= ``min_support``.

    ``items`` holds distinct (basket, item) rows; ``counts`` may pass in
    their ``item_counts`` when the caller needs them too.  An item in fewer than
    ``min_support`` baskets cannot be in such a pair, so only items that pass
    that count are paired, and only within one basket.
    """
    if counts is None:
        counts = item_counts(items)
    frequent = items.join(counts.where(F.col("baskets") >= min_support).select("item"), "item", "left_semi")
    a = frequent.select("basket", F.col("item").alias("item_a"))
    b = frequent.select("basket", F.col("item").alias("item_b"))
    return (
        a.join(b, "basket").where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b").agg(F.count("*").alias("support"))
        .where(F.col("support") >= min_support)
    )


def item_counts(items: DataFrame) -> DataFrame:
    """item, baskets: the number of baskets holding each item."""
    return items.groupBy("item").agg(F.count("*").alias("baskets"))
