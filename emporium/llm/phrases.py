"""Removal of passages that repeat across documents, located by Aho-Corasick automata.

Documents are dealt into shards of consecutive ids.  One exchange compares the
shards' window hashes and tells each shard which of its windows also occur in
an earlier one.  Each shard then confirms its recurring passages, compiles them
into automata and streams its documents through these.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.words import slices, utf8, window_hashes, word_hashes

_FIRST, _LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", automaton_chars: int = 4_000_000) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that starts in a document of smaller id too.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` (the words
    left, joined by single spaces) per row of ``docs``.  A null or blank text has
    no words.  Rows that share an id are kept apart and don't count as earlier
    than one another; a null id counts as the largest.  Other columns are not
    returned.  Windows are judged on the input, not on what is left of it.

    ``automaton_chars`` bounds the text compiled into one automaton; a shard with
    more recurring text uses several.  A shard is held by one task, so
    ``spark.sql.shuffle.partitions`` sets the memory needed.
    """
    n = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    cuts = docs.agg(F.percentile_approx("id", [k / n for k in range(1, n)]).alias("cuts")).first()["cuts"] if n > 1 else []
    splits = [-float("inf"), *sorted({float(x) for x in cuts or [0]}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="shard", handleInvalid="keep").transform(docs.withColumn("at", F.col("id").cast("double")))
    shards = dealt.select(F.col("shard").cast("int").alias("shard"), "id", "text").repartition(n // 2, "shard")

    def hashed(table: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([h for h, _, _ in _windows(utf8(table["text"]), window)] or [np.zeros(0, np.uint64)]))
        ends = np.searchsorted(found, np.array([(k << 64) // n for k in range(1, n)], np.uint64)).tolist()
        parts = [(k, found[a:b].tobytes()) for k, (a, b) in enumerate(zip([0, *ends], [*ends, len(found)], strict=True)) if b > a]
        return pa.table({"part": pa.array([k for k, _ in parts], pa.int32()), "shard": pa.array([table["shard"][0].as_py()] * len(parts), pa.int32()), "hashes": pa.array([x for _, x in parts], pa.binary())})

    def cleaned(docs: pa.Table, earlier: pa.Table) -> pa.Table:
        return _clean(docs, earlier, window, automaton_chars)

    hashes = shards.groupBy("shard").applyInArrow(hashed, "part int, shard int, hashes binary")
    earlier = hashes.groupBy("part").applyInArrow(_seen_earlier, "shard int, hashes binary")
    out = shards.groupBy("shard").cogroup(earlier.groupBy("shard")).applyInArrow(cleaned, "id long, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id_col)


def _windows(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: each window's hash, its text's index and its first word's number in that text."""
    for a, b in slices(texts):
        words, before = word_hashes(texts[a:b])
        h, starts = window_hashes(words, before, length)
        text = np.searchsorted(before, starts, "right") - 1
        yield h, text + a, starts - before[text]


def _seen_earlier(table: pa.Table) -> pa.Table:
    """For each shard, the hashes that a shard of smaller number holds too."""
    table = table.sort_by("shard")
    each = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    shard = np.repeat(np.array(table["shard"], np.int32), [len(x) for x in each])
    h = np.concatenate(each)
    order = np.argsort(h, kind="stable")
    again = order[1:][h[order[1:]] == h[order[:-1]]]
    again.sort()
    shards, starts = np.unique(shard[again], return_index=True)
    return pa.table({"shard": pa.array(shards, pa.int32()), "hashes": pa.array([x.tobytes() for x in np.split(h[again], starts[1:])][: len(shards)], pa.binary())})


def _clean(docs: pa.Table, earlier: pa.Table, window: int, automaton_chars: int) -> pa.Table:
    docs = docs.sort_by("id")  # nulls last
    ids = np.array(docs["id"].fill_null(_LAST), np.int64)
    texts = utf8(docs["text"])
    known = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in earlier["hashes"].to_pylist()] or [np.zeros(0, np.uint64)]))
    automata = _automata(_recurring_passages(texts, ids, known, window), automaton_chars)
    n_words, n_removed, kept = [], [], []
    words = [b"".join((b" ", b" ".join(t.split()), b" ")) if t.strip() else b"" for t in texts]
    covered: list[list[np.ndarray]] = [[] for _ in texts]
    for automaton in automata:
        for k, text in enumerate(words):
            found = [(end, size) for end, (size, after) in automaton.iter(text.decode(errors="surrogateescape")) if after < ids[k]]
            if found:
                covered[k].append(np.array(found, np.int64))
    for text, found in zip(words, covered, strict=True):
        n = max(0, text.count(b" ") - 1)
        if found:
            ends, sizes = np.concatenate(found).T
            spaces = np.flatnonzero(np.frombuffer(text.decode(errors="surrogateescape").encode("utf-32-le", "surrogatepass"), "<u4") == 32)
            stops = np.searchsorted(spaces, ends)  # the space after a word has the next word's number
            steps = np.bincount(stops - sizes, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
            left = np.flatnonzero(np.cumsum(steps[:n]) == 0)
            each = text.split(b" ")[1:-1]
            text = b" ".join([each[k] for k in left.tolist()])
            n_removed.append(n - len(left))
        else:
            text = text[1:-1]
            n_removed.append(0)
        n_words.append(n)
        kept.append(text)
    return pa.table({"id": docs["id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})


def _recurring_passages(texts: list[bytes], ids: np.ndarray, known: np.ndarray, window: int) -> dict[str, tuple[int, int]]:
    """Passages made of windows that start in an earlier document as well.

    Each has its number of words and the id after which a document repeats it.
    Long passages are cut where a window's hash says so: copies are then cut
    alike and share their pieces, which overlap so that no window is lost.
    """
    each = list(_windows(texts, window))
    if not each:
        return {}
    h, text, start = (np.concatenate(x) for x in zip(*each, strict=True))
    order = np.argsort(h, kind="stable")
    first = np.flatnonzero(np.diff(h[order], prepend=h[order[:1]] + np.uint64(1)))
    after = np.empty(len(h), np.int64)
    after[order] = np.repeat(ids[text[order[first]]], np.diff(first, append=len(h)))
    if len(known):
        after[known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h] = _FIRST
    again = np.flatnonzero(after < ids[text])
    if not len(again):
        return {}
    new = (np.diff(again, prepend=-2) != 1) | (np.diff(text[again], prepend=-1) != 0) | (h[again] % np.uint64(64) == 0)
    heads = np.flatnonzero(new)
    sizes = np.diff(heads, append=len(again)) + window - 1
    afters = np.maximum.reduceat(after[again], heads)
    found: dict[str, tuple[int, int]] = {}
    at, words = -1, []
    for k, s, size, since in zip(text[again[heads]].tolist(), start[again[heads]].tolist(), sizes.tolist(), afters.tolist(), strict=True):
        if k != at:
            at, words = k, texts[k].split()
        found[b"".join((b" ", b" ".join(words[s : s + size]), b" ")).decode(errors="surrogateescape")] = (size, since)
    return found


def _automata(passages: dict[str, tuple[int, int]], most_chars: int) -> Iterator[ahocorasick.Automaton]:
    automaton, held = ahocorasick.Automaton(), 0
    for passage, value in passages.items():
        if held and held + len(passage) > most_chars:
            automaton.make_automaton()
            yield automaton
            automaton, held = ahocorasick.Automaton(), 0
        automaton.add_word(passage, value)
        held += len(passage)
    if held:
        automaton.make_automaton()
        yield automaton


def document_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words left after removing passages that earlier documents hold, as counts and a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
