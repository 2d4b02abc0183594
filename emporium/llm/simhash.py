"""Near-duplicate documents by SimHash fingerprints, compared through pivot distances."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.sizes import broadcast_if_small
from emporium.llm.words import mixed, utf8
from emporium.operators.graph import connected_components
from emporium.session import work_root

#: Reference fingerprints whose distances are tabulated for every fingerprint.
PIVOTS = mixed(np.arange(1, 17, dtype=np.uint64))


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, fingerprint: the 64-bit SimHash of each text as a signed integer.

    Letters A-Z count as small ones.  A bit is set if it is set in more than half
    of the hashes (XXH64, seed 42) of the runs of ``shingle`` words, repeats
    included.  A text with fewer words is one run; without words it gets 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([_fingerprint(t, shingle) for t in utf8(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(hashed, "id long, fingerprint long")


def _fingerprint(text: bytes, shingle: int, most: int = 1 << 18) -> int:
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], stops[:-1]])[: max(1, len(words) - shingle + 1)].tolist()
    stops = (stops[min(shingle, len(words)) - 1 :] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), most):
        h = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[k : k + most], stops[k : k + most], strict=True)], ">u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts)).view(">u8")[0])


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, most_bits: int = 4, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 20_000) -> DataFrame:
    """``id_col``, fingerprint, component_id for every row of ``docs``.

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Texts without
    words share the fingerprint 0 and are linked like any others.  Rows that
    repeat an id each get a row; null ids are kept and never name a component
    unless it has no other id.  Other columns are ignored.

    Equal fingerprints are compared once.  ``bucket_rows`` bounds how many
    fingerprints of a bucket meet in one task; larger buckets are divided.
    """
    work_root(docs.sparkSession)
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = marked.select("fingerprint").distinct().checkpoint()
    links = fingerprint_links(distinct, most_bits, bucket_rows)
    groups = connected_components(distinct.toDF("node"), links).toDF("fingerprint", "root")
    least = marked.groupBy("fingerprint").agg(F.min("id").alias("least")).join(groups, "fingerprint").checkpoint()
    named = broadcast_if_small(least.groupBy("root").agg(F.min("least").alias("component_id")).checkpoint())
    names = least.join(named, "root").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprint_links(distinct: DataFrame, most_bits: int, bucket_rows: int = 20_000) -> DataFrame:
    """src, dst: enough links at ``most_bits`` or fewer differing bits to connect all that are linked.

    With the bits in b blocks, two such fingerprints agree in b - ``most_bits``
    of them, so they share one of the buckets that each choice of blocks makes.
    Within a bucket, a table of distances to the reference fingerprints discards
    pairs: the distances of two fingerprints to any reference differ by no more
    than they do.  The survivors are compared bit by bit.

    A bucket of more than ``bucket_rows`` fingerprints is dealt into smaller ones by
    blocks of its other bits, which loses no pair for the same reason.  What is
    still larger is compared piece against piece.
    """
    n = max(2, distinct.count())
    blocks = next(b for b in range(most_bits + 1, 65) if 64 * (b - most_bits) / b >= min(math.log2(n), 40))
    masks = _block_choices(list(range(64)), blocks, blocks - most_bits)
    keyed = distinct.select("fingerprint", F.inline(F.array(*[F.struct(F.lit(k).alias("choice"), _bucket(F.lit(k), F.lit(m)).alias("key")) for k, m in enumerate(masks)])))
    large = _large_buckets(keyed, bucket_rows)
    if large.isEmpty():
        keyed = keyed.select("fingerprint", "key")
    else:
        some = broadcast_if_small(large.select("key"))
        finer = [(k, x) for k, m in enumerate(masks) for x in _block_choices([b for b in range(64) if not m >> b & 1], 2 * most_bits, most_bits)]
        finer = F.broadcast(distinct.sparkSession.createDataFrame(finer, "choice int, mask long"))
        again = keyed.join(some, "key").join(finer, "choice").select("fingerprint", _bucket(F.col("key"), F.col("mask")).alias("key"))
        keyed = _in_pieces(keyed.join(some, "key", "left_anti").select("fingerprint", "key").unionByName(again), bucket_rows)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.array(b["fingerprint"]), np.array(b["key"])) for b in batches]
        if held:
            src, dst = _links(*(np.concatenate(x) for x in zip(*held, strict=True)), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return keyed.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key").mapInArrow(linked, "src long, dst long")


def _block_choices(bits: list[int], blocks: int, chosen: int) -> list[int]:
    """Masks, as signed integers, of each choice of ``chosen`` from ``blocks`` even blocks of some bits."""
    cuts = [len(bits) * k // max(1, blocks) for k in range(blocks + 1)]
    each = [sum(1 << b for b in bits[a:z]) for a, z in itertools.pairwise(cuts)]
    masks = [sum(x) for x in itertools.combinations(each, chosen)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _bucket(within: Column, mask: Column) -> Column:
    return F.xxhash64(within, mask, F.col("fingerprint").bitwiseAND(mask))


def _large_buckets(keyed: DataFrame, bucket_rows: int) -> DataFrame:
    """key, pieces: the buckets of more than ``bucket_rows`` fingerprints, and how many pieces of that size they make."""
    counts = keyed.groupBy("key").count().where(F.col("count") > bucket_rows)
    return counts.select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("pieces")).checkpoint()


def _in_pieces(keyed: DataFrame, bucket_rows: int) -> DataFrame:
    """fingerprint, key with a bucket for each pair of pieces in place of every large bucket."""
    large = _large_buckets(keyed, bucket_rows)
    if large.isEmpty():
        return keyed
    piece, other = F.pmod(F.xxhash64("fingerprint", "key"), F.col("pieces")), F.col("other")
    others = F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("pieces") - 1))
    pair = F.xxhash64("key", F.least(piece, other), F.greatest(piece, other))
    return keyed.join(broadcast_if_small(large), "key", "left").withColumn("other", F.explode(others)).select(
        "fingerprint", F.when(F.col("pieces").isNull(), F.col("key")).otherwise(pair).alias("key"))


def _links(found: np.ndarray, keys: np.ndarray, most_bits: int, most_pairs: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    found, keys = found[order].view(np.uint64), keys[order]
    near = np.bitwise_count(found[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    src, dst = np.zeros(0, np.int64), np.zeros(0, np.int64)
    new, held = [], 0
    rows, step = np.arange(len(keys)), 1
    while len(rows):
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        a = rows
        for k in range(len(PIVOTS)):
            a = a[np.abs(near[a, k] - near[a + step, k]) <= most_bits]
        a = a[np.bitwise_count(found[a] ^ found[a + step]) <= most_bits]
        new.append((a, a + step))
        held += len(a)
        step += 1
        if held > most_pairs:
            src, dst = _forest(found, src, dst, new)
            new, held = [], 0
    return _forest(found, src, dst, new)


def _forest(found: np.ndarray, src: np.ndarray, dst: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One link from each linked fingerprint to the least of its group, in place of all links."""
    a = np.concatenate([src, *(found[x].view(np.int64) for x, _ in pairs)])
    b = np.concatenate([dst, *(found[y].view(np.int64) for _, y in pairs)])
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while len(a):
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label != label[label]).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
