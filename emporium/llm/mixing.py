"""Mixing document sources to target weights by nested hash thresholds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.sizes import broadcast_if_small
from emporium.llm.words import GAPS
from emporium.session import work_root

_HASH_BITS, _LEVEL_BITS = 60, 10


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", row_col: str | None = None) -> DataFrame:
    """How often the mix takes each document: id, source, size, source_size, target, copies, taken.

    ``size`` counts the text's words (null text: 0).  Sources in code-point order,
    null last, get the ``weights`` in turn and share ``share`` of all words by
    weight; none gets more than ``most_repeats`` times its own words, and what it
    can't use goes to the others by weight.  Every document is taken the same
    whole number of times, and those whose id hashes below the source's threshold
    once more.  ``taken`` is size times copies.

    The threshold comes from word counts per hash bucket: the bucket in which the
    budget ends is split again, until one hash value is left, and the nearer side
    of it is taken.  Nothing is sorted and a rerun takes the same documents.
    Rows with equal ids (or null ids) are taken together.  With ``row_col``, a
    column of that name holds all columns of the document, which is then read twice.
    """
    work_root(docs.sparkSession)
    size = F.size(F.array_remove(F.split(F.coalesce(text_col, F.lit("")), GAPS), ""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - _HASH_BITS).alias("hash"),
        *([F.struct("*").alias(row_col)] if row_col else []),
    )
    sized = rows.select("id", "source", "size", "hash").checkpoint()
    sources = source_targets(sized, weights, share, most_repeats).checkpoint()
    limits = broadcast_if_small(_thresholds(sized, sources).checkpoint())
    own = F.col("l.source").eqNullSafe(F.col("d.source"))
    copies = (F.col("whole") + (F.col("hash") < F.col("below")).cast("long")).alias("copies")
    mixed = (rows if row_col else sized).alias("d").join(limits.alias("l"), own).select("id", "d.source", "size", "source_size", "target", copies, *([row_col] if row_col else []))
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).withColumnsRenamed({"id": id_col, "source": source_col})


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int) -> DataFrame:
    """source, source_size, target: the words to take from each source (one row each)."""
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    each = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("most"))
    )
    # With the sources filled in the order in which they reach their limits, the words per weight that
    # the others get first rise and then fall; the highest value is where no other source is full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.sum("most").over(filling) - F.col("most")
    waiting = F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / waiting
    return each.withColumn("level", level).withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))).select("source", "source_size", "target")


def _thresholds(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """source, source_size, target, whole, below: all documents ``whole`` times, those with a hash under ``below`` once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.withColumn("whole", whole)
    edge = sources.select("source", F.lit(0).cast("long").alias("bucket"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("need")).where("need > 0")
    rest, found = sized, []
    for bits in range(_LEVEL_BITS, _HASH_BITS + 1, _LEVEL_BITS):
        edge = broadcast_if_small(edge.checkpoint())
        inside = F.col("e.source").eqNullSafe(F.col("d.source")) & (F.shiftright("hash", _HASH_BITS - bits + _LEVEL_BITS) == F.col("e.bucket"))
        rest = rest.alias("d").join(edge.alias("e"), inside).select("d.source", "size", "hash", "e.need")
        if bits > _LEVEL_BITS:
            rest = rest.checkpoint()
        up_to = Window.partitionBy("source").orderBy("bucket")
        buckets = rest.groupBy("source", F.shiftright("hash", _HASH_BITS - bits).alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"), F.first("need").alias("need"))
        last = (
            buckets.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
            .where((F.col("before") < F.col("need")) & (F.col("need") <= F.col("before") + F.col("words"))).checkpoint()
        )
        nearer = F.col("before") + F.col("words") - F.col("need") <= F.col("need") - F.col("before")
        found.append(last.where("low = high").select("source", (F.col("low") + nearer.cast("long")).alias("below")))
        edge = last.where("low < high").select("source", "bucket", (F.col("need") - F.col("before")).alias("need"))
        if edge.isEmpty():
            break
    below = reduce(DataFrame.unionByName, found)
    same = F.col("s.source").eqNullSafe(F.col("b.source"))
    return sources.alias("s").join(below.alias("b"), same, "left").select("s.*", F.coalesce("below", F.lit(0)).alias("below"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a training mix takes from every document, with its source's size and target."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
