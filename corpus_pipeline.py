"""Cleaning of a document corpus for training, as stages over stored tables.

Each stage reads what the one before it kept and returns the columns of
``documents``; the last adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.decontamination import benchmark_matches
from emporium.llm.mixing import mix_sources
from emporium.llm.quality import judge_quality
from emporium.llm.simhash import near_duplicate_groups
from emporium.llm.site_lines import drop_site_lines
from emporium.llm.sizes import broadcast_if_small
from emporium.session import new_folder


def _packed(docs: DataFrame, *beside: str) -> DataFrame:
    """Each document as one struct ``document``, with copies of the columns ``beside`` it, so that no other column can clash."""
    return docs.select(F.struct("*").alias("document"), *beside)


def _with_text(docs: DataFrame, changed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of ``changed`` with the columns of ``docs`` and a new text; n_chars follows it."""
    old = F.col("document")
    new = {"text": F.when(old["text"].isNotNull(), F.col(text)), "n_chars": F.length(text).cast("long")}
    return changed.select(*[new.get(c, old[c]).alias(c) for c in docs.columns])


def _keyed(docs: DataFrame, *beside: str) -> DataFrame:
    """Packed ``docs``, which are read from stored Parquet files, with each row's place there hashed as ``row_key``.

    Unlike doc_id it is never null and never repeats.
    """
    return docs.select(F.struct(*docs.columns).alias("document"), *beside, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows whose row_key is in ``rows``."""
    return _keyed(docs).join(broadcast_if_small(rows.distinct().checkpoint()), "row_key", "left_anti").select("document.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines and documents that fail the quality rules."""
    return _with_text(docs, judge_quality(_packed(docs, "text")).where("kept"), "clean_text")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many of its documents."""
    return _with_text(docs, drop_site_lines(_packed(docs, "source", "text")))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that of smallest id, null ids last."""
    keyed = _keyed(docs, "doc_id", "text")
    groups = near_duplicate_groups(keyed, id_col="row_key").select("row_key", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key").alias("order")
    rows = keyed.select("row_key", order).join(groups, "row_key").checkpoint()
    first = rows.groupBy("component_id").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    return _without(docs, rows.join(broadcast_if_small(first), "component_id").where("row_key != first.row_key").select("row_key"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, benchmark_matches(_keyed(docs, "text"), benchmark, id_col="row_key").select("row_key"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the number of copies as ``copies``, which they must not have yet.

    Documents of equal id and text are taken together, others each by itself, also without an id.
    """
    if "copies" in docs.columns:
        raise ValueError("the documents have a column named copies, which the mix adds")
    keyed = docs.select(F.struct("*").alias("document"), "source", "text", F.xxhash64("doc_id", "text").alias("key"))
    return mix_sources(keyed, id_col="key", row_col="row").where("copies > 0").select("row.document.*", "copies")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of ``documents``: all stages in order, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
