"""How two tokenizers cut the same texts: groups of tokens that span the same bytes, and which tokens overlap."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tokenizers import Encoder, byte_level_encoder, piece_encoder
from emporium.llm.words import slices, utf8
from emporium.session import work_root

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """text_key, copies, n_a, n_b, n_groups, n_links, groups, pairs, times: one row per distinct text of ``docs``.

    Tokenizer A is a byte-level BPE file, B a SentencePiece model; both files are read here and
    sent along.  ``groups`` spells the alignment with token ids, as ``a1,a2|b1;a3|b2,b3``: a
    group ends wherever a token of A and one of B end together.  A link is an occurrence of a
    token of A and one of B that share a byte; ``pairs`` holds the linked ids, A's times 2**32
    plus B's, each once, and ``times`` how many links of the text have them.

    Texts that are null or empty are left out.  A text that the tokens of A or B don't spell
    exactly (after a space) has no tokens: zeros and an empty ``groups``.  ``text_key`` is the
    SHA-256 of the text.
    """
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as f:
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_encoder(shared.value[0]), piece_encoder(shared.value[1])
        for batch in batches:
            texts = utf8(batch["text"])
            for start, stop in slices(texts, 1 << 21):
                found = _align(texts[start:stop], first, second)
                kept = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([kept["text_key"], kept["copies"], *found], names)

    names = ["text_key", "copies", *COUNTS, "groups", "pairs", "times"]
    texts = docs.where(F.length(text_col) > 0).groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("copies"))
    return texts.select(F.unhex(F.sha2("text", 256)).alias("text_key"), "copies", "text").mapInArrow(
        aligned, f"text_key binary, copies long, {', '.join(f'{k} long' for k in COUNTS)}, groups string, pairs array<long>, times array<int>")


def _align(texts: list[bytes], first: Encoder, second: Encoder) -> list[pa.Array]:
    """The columns of ``align_texts`` from n_a on."""
    tokens: tuple[list[list[int]], list[list[int]]] = [], []
    for text in texts:
        plain = text.decode(errors="replace")
        a, b = first.encode(plain), second.encode(plain)
        spelled = first.spelled(a) == second.spelled(b) == b" " + text
        tokens[0].append(a if spelled else [])
        tokens[1].append(b if spelled else [])
    # Both tokenizers spell the same bytes, so the places where tokens end run on alike over all texts.
    n_a, n_b = (np.array([len(x) for x in t], np.int64) for t in tokens)
    a, b = (np.fromiter((k for x in t for k in x), np.int64) for t in tokens)
    ends_a, ends_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
    ends = np.union1d(ends_a, ends_b)
    at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)  # each stretch between two ends is one link
    shared = ends[(ends_a[at_a] == ends) & (ends_b[at_b] == ends)] if len(ends) else ends
    owner = np.repeat(np.arange(len(texts)), n_a)
    of_link = owner[at_a]
    n_links = np.bincount(of_link, minlength=len(texts))
    n_groups = np.bincount(owner[np.searchsorted(ends_a, shared)], minlength=len(texts))

    seen, which = np.unique((a[at_a] << 32) + b[at_b], return_inverse=True)
    pair, times = np.unique(of_link * max(len(seen), 1) + which, return_counts=True)
    stops = np.searchsorted(pair, np.arange(len(texts) + 1) * max(len(seen), 1)).astype(np.int32)
    pairs = pa.ListArray.from_arrays(stops, seen[pair % max(len(seen), 1)])
    return [*map(pa.array, (n_a, n_b, n_groups, n_links, _spell_groups(a, b, ends_a, ends_b, shared, n_a + n_b))), pairs, pa.ListArray.from_arrays(stops, times.astype(np.int32))]


def _spell_groups(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, shared: np.ndarray, sizes: np.ndarray) -> list[str]:
    """The groups of each text, of which the tokens of both tokenizers number ``sizes``."""
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    before_b = np.concatenate([[0], np.searchsorted(ends_b, shared, "right")])  # tokens of B before each group
    up_to_a = np.searchsorted(ends_a, shared, "right")
    parts = np.empty(len(a) + len(b), object)
    for ids, ends, group, places, mark in ((a, ends_a, group_a, np.arange(len(a)) + before_b[group_a], "|"), (b, ends_b, group_b, np.arange(len(b)) + up_to_a[group_b], ";")):
        used, which = np.unique(ids, return_inverse=True)
        names = np.array([[f"{k}," for k in used], [f"{k}{mark}" for k in used]], object).reshape(2, -1)
        parts[places] = names[(shared[group] == ends).astype(int), which]
    stops = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    return ["".join(parts[i:j].tolist())[:-1] for i, j in zip(stops, stops[1:], strict=False)]


def link_counts(texts: DataFrame) -> DataFrame:
    """pair, links, best: how many links of all documents each pair of ids has, and whether that is the most of its B id.

    ``texts`` comes from ``align_texts``; the links of a text count once per copy.
    """
    each = texts.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    counts = each.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum(F.col("x.times") * F.col("copies")).alias("links"))
    token = F.col("pair").bitwiseAND((1 << 32) - 1)
    highest = counts.groupBy(token.alias("token")).agg(F.max("links").alias("most"))
    return counts.withColumn("token", token).join(highest, "token").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def link_strength(texts: DataFrame, counts: DataFrame, shard_pairs: int = 4_000_000) -> DataFrame:
    """text_key, n_best, count_sum: how many links of a text are the best of their B id, and the sum of all its links' counts.

    Texts are dealt into shards of about ``shard_pairs`` pairs.  A shard fetches the count of each of its pairs once,
    so a frequent pair meets the counts once per shard, not once per text.
    """
    listed = texts.where(F.size("pairs") > 0)
    total = listed.agg(F.sum(F.size("pairs"))).first()[0] or 0
    shards = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_pairs))
    listed = listed.select(F.pmod(F.xxhash64("text_key"), F.lit(shards)).alias("shard"), "text_key", "pairs", "times")
    needed = listed.select(F.col("shard").alias("of_shard"), F.explode("pairs").alias("pair")).distinct().join(counts, "pair")
    return listed.groupBy("shard").cogroup(needed.groupBy("of_shard")).applyInArrow(_strength, "text_key binary, n_best long, count_sum long")


def _strength(texts: pa.Table, counts: pa.Table) -> pa.Table:
    pairs, times = texts["pairs"].combine_chunks(), texts["times"].combine_chunks().flatten().to_numpy()
    stops = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
    order = np.argsort(known := counts["pair"].to_numpy())
    row = order[np.searchsorted(known[order], pairs.flatten().to_numpy())]
    sums = [np.concatenate([[0], np.cumsum(counts[k].to_numpy(zero_copy_only=False)[row] * times)]) for k in ("best", "links")]
    return pa.table([texts["text_key"], *(np.diff(x[stops]) for x in sums)], ["text_key", "n_best", "count_sum"])


def document_token_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document with the measures of how two public tokenizers align on its text.

    ``tokenizers`` is the folder of their files, by default that named by TOKENIZER_DIR.
    Each distinct text is tokenized once.  Documents without tokens have zeros and an empty digest.
    """
    work_root(spark)
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    texts = align_texts(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    texts = texts.withColumn("groups_sha256", digest).drop("groups").checkpoint()
    measures = texts.drop("pairs", "times", "copies").join(link_strength(texts, link_counts(texts)), "text_key", "left")
    numbers = [F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in (*COUNTS, "n_best", "count_sum")]
    keyed = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("text_key"))
    return keyed.join(measures, "text_key", "left").select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
