"""Training texts that hold benchmark items, found with a BM25 index of the items.

Every passage of every text is a query.  Block-max bounds discard most items
without scoring them; the items that reach their threshold are verified by the
word runs that they share with the passage.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.words import slices, window_hashes, word_hashes

_PUNCTUATION = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))
#: Where an item's question ends and its answer begins.
PART_BREAK = re.compile(r"\n+|(?<=\?)\s+")
_K1, _B = 1.2, 0.75


def _plain(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION)


class ItemIndex:
    """BM25 impacts of the terms of some items, divided by the score that an item must reach.

    An item's threshold is its full score less that of as many of its best terms
    as a passage may lack and still hold ``overlap`` of the item's word runs.
    """

    def __init__(self, items: list[tuple[int, str]], shingle: int, overlap: float, block: int = 32) -> None:
        items = [(k, t) for k, t in items if _plain(t).strip()]
        self.ids = [k for k, _ in items]
        words = [word_hashes([_plain(t)])[0] for _, t in items]
        self.longest = max((len(w) for w in words), default=1)
        self.run_words = [min(shingle, len(w)) for w in words]  # an item of fewer words is one run
        self.runs = [_runs(w, n) for w, n in zip(words, self.run_words, strict=True)]
        parts = [[w for x in PART_BREAK.split(t) if len(w := word_hashes([_plain(x)])[0])] for _, t in items]
        self.parts = [[(n := min(shingle, len(w)), _runs(w, n)) for w in some] for some in parts]  # a short part is one run, too
        self.terms = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
        impacts = np.zeros((len(self.terms), len(items)), np.float32)
        counts = [np.unique(np.searchsorted(self.terms, w), return_counts=True) for w in words]
        held = np.bincount(np.concatenate([t for t, _ in counts] or [np.zeros(0, np.int64)]), minlength=len(self.terms))
        idf = np.log1p((len(items) - held + 0.5) / (held + 0.5))
        mean = sum(map(len, words)) / max(1, len(words))
        for k, (terms, n) in enumerate(counts):
            impact = idf[terms] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(words[k]) / mean))
            spare = math.floor((1 - overlap) * len(self.runs[k]) + 1e-9)
            least = impact.sum() - np.sort(impact)[::-1][:spare].sum()
            impacts[terms, k] = impact / max(least, 1e-9)
        starts = range(0, len(items), block)
        self.blocks = [impacts[:, a : a + block] for a in starts]
        self.block_most = np.stack([b.max(axis=1) for b in self.blocks], axis=1) if items else np.zeros((0, 0), np.float32)
        self.most = self.block_most.max(axis=1) if items else np.zeros(0, np.float32)
        self.block = block

    @property
    def size(self) -> int:
        """Bytes of the impacts, which make up most of the index."""
        return sum(b.nbytes for b in self.blocks)

    def search(self, term: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passage, item and relative score of all that reach 1; ``term`` lists the passages' terms from ``starts`` on."""
        enough = 1 - 1e-4
        sizes = np.diff(starts, append=len(term))
        left = np.flatnonzero(np.add.reduceat(self.most[term], starts) >= enough)
        if not len(left):
            return
        rows, at = _gathered(starts[left], sizes[left])
        bounds = np.add.reduceat(self.block_most[term[rows]], at, axis=0)
        for b, impacts in enumerate(self.blocks):
            for some in np.array_split(near := left[bounds[:, b] >= enough], len(near) // 4096 + 1):
                if len(some):
                    rows, at = _gathered(starts[some], sizes[some])
                    scores = np.add.reduceat(impacts[term[rows]], at, axis=0)
                    for p, k in zip(*np.nonzero(scores >= enough), strict=True):
                        yield int(some[p]), b * self.block + int(k), float(scores[p, k])


def _gathered(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of some runs one after another, and where each run then starts."""
    at = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - at, sizes), at


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the distinct runs of ``length`` words."""
    return np.unique(window_hashes(words, np.array([0, len(words)]), length)[0])


def _found(texts: list[str | None], indexes: list[ItemIndex], shingle: int, overlap: float) -> Iterator[tuple[int, int, float, float]]:
    """Text, item id, best relative score and share of the item's runs that a passage of the text holds."""
    plain = [_plain(t) for t in texts]
    for a, b in slices(plain, 1 << 22):
        words, before = word_hashes(plain[a:b])
        for index in indexes if len(words) else []:
            for t, k, score, share in _held(words, before, index, shingle, overlap):
                yield a + t, index.ids[k], score, share


def _held(words: np.ndarray, before: np.ndarray, index: ItemIndex, shingle: int, overlap: float) -> Iterator[tuple[int, int, float, float]]:
    """As ``_found``, for the words of some texts and the items of one index by number."""
    if not index.ids:
        return
    stride = math.ceil(1.5 * index.longest)  # a passage has twice as many words, so that a stretch of this length lies within one
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    places = np.flatnonzero(index.terms[term] == words)
    if not len(places):
        return
    text = np.searchsorted(before, places, "right") - 1
    first = np.concatenate([[0], np.cumsum(np.diff(before) // stride + 2)])  # passages before each text
    passage = first[text] + (places - before[text]) // stride
    keys = np.concatenate([passage, passage + 1]) * len(index.terms) + np.concatenate([term[places]] * 2)
    keys = np.unique(keys)
    passages, starts = np.unique(keys // len(index.terms), return_index=True)
    best: dict[tuple[int, int], tuple[float, float]] = {}
    for p, k, score in index.search(keys % len(index.terms), starts):
        t = int(np.searchsorted(first, passages[p], "right") - 1)
        start = before[t] + (passages[p] - first[t] - 1) * stride
        held = words[max(before[t], start) : min(before[t + 1], start + 2 * stride)]
        share = float(np.isin(index.runs[k], _runs(held, index.run_words[k])).mean())
        if share >= overlap and all(np.isin(x, _runs(held, n)).mean() >= overlap / 2 for n, x in index.parts[k]):
            best[t, k] = max(best.get((t, k), (0.0, 0.0)), (share, score))
    for (t, k), (share, score) in best.items():
        yield t, k, score, share


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, overlap: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", index_items: int = 512, pass_mb: int = 256) -> DataFrame:
    """``id_col``, item_id, score, overlap: each document with each benchmark item that it holds.

    A document holds an item if one of its passages has at least ``overlap`` of
    the item's runs of ``shingle`` words, and half that share of the runs of its
    question and of its answer (parted by a line break or question mark).  Letter
    case and ASCII punctuation don't count; an item, question or answer of fewer
    words must occur as a whole.  ``score`` is the passage's BM25 score over the least that such a
    passage can have.  Null and blank texts hold nothing and items without words
    are left out.  Rows that repeat an id are each reported.

    An index holds ``index_items`` items and is broadcast; a larger benchmark
    takes several.  One pass over the documents searches as many indexes as
    ``pass_mb`` allows, since every task holds them in memory.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).cast("long"), item_text_col).where(F.col(item_text_col).isNotNull())
    schema = "id long, item_id long, score double, overlap double"

    def searched(indexes: list[Broadcast]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = batch["id"].to_pylist(), list(_found(batch["text"].to_pylist(), [x.value for x in indexes], shingle, overlap))
                columns = list(zip(*[(ids[t], item, score, share) for t, item, score, share in found], strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 2, strict=True)], ["id", "item_id", "score", "overlap"])

        return docs.mapInArrow(search, schema)

    parts, indexes, held = [], [], 0
    for some in itertools.batched(items.toLocalIterator(), index_items):
        index = ItemIndex([tuple(x) for x in some], shingle, overlap)
        if indexes and held + index.size > pass_mb << 20:
            parts.append(searched(indexes))
            indexes, held = [], 0
        indexes.append(context.broadcast(index))
        held += index.size
    if indexes:
        parts.append(searched(indexes))
    found = reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_col)


def document_benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
