"""Hard negatives for contrastive training, found through an inverted multi-index."""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.session import work_root

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """``size`` centres by k-means, begun at points far from each other; zeros if there are no points."""
    centres = np.zeros((size, points.shape[1]))
    if len(points):
        apart = np.full(len(points), np.inf)
        for k in range(size):
            centres[k] = points[np.argmax(apart)]
            apart = np.minimum(apart, ((points - centres[k]) ** 2).sum(axis=1))
    for _ in range(rounds if len(points) else 0):
        near = _nearest(points, centres)
        for k in np.unique(near):
            centres[k] = points[near == k].mean(axis=0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """Rows in cells, one for each pair of a first-half and a second-half centre."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort([*vectors.T[::-1], labels, ids])
            order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
            ids, labels, vectors = ids[order], labels[order], vectors[order]
        self.middle, self.codebooks, self.reach, codes = len(codebooks[0][0]), codebooks, [], []
        for half, centres in zip(self.halves(vectors), codebooks, strict=True):
            code = _nearest(half, centres)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
            codes.append(code)
            self.reach.append(radius + 1e-9 * (radius + np.linalg.norm(centres, axis=1)))  # for rounding
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.stops = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = vectors.astype(np.float64)
        return x[..., : self.middle], x[..., self.middle :]

    def cells(self, query: np.ndarray):
        """(bound, first row, last row) of the cells that hold rows, by falling bound on their rows' scores.

        The bound is the sum of one for each half.  A heap holds the next pairs of
        half bounds, so that only cells that are asked for are ever ranked.
        """
        bounds = [c @ q + np.linalg.norm(q) * r for q, c, r in zip(self.halves(query), self.codebooks, self.reach, strict=True)]
        first, second = (np.argsort(-b, kind="stable") for b in bounds)
        heap = [(-bounds[0][first[0]] - bounds[1][second[0]], 0, 0)]
        while heap:
            bound, a, b = heapq.heappop(heap)
            cell = first[a] * len(second) + second[b]
            if self.stops[cell] < self.stops[cell + 1]:
                yield -bound, self.stops[cell], self.stops[cell + 1]
            if b + 1 < len(second):
                heapq.heappush(heap, (-bounds[0][first[a]] - bounds[1][second[b + 1]], a, b + 1))
            if b == 0 and a + 1 < len(first):
                heapq.heappush(heap, (-bounds[0][first[a + 1]] - bounds[1][second[0]], a + 1, 0))

    def best(self, anchor: int, label: int, query: np.ndarray, same: bool, windows: list[tuple[int, int]], most: int, together: int = 512) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, ids and scores of its ``most`` highest rows; ties by id.

        Only rows of the anchor's label count if ``same``, else only those of others.  A
        window is certain once the next cell's bound lies below its last row or its
        lower end; the search ends when all windows are.  ``together`` rows or more are
        scored at once.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        spans: list[np.ndarray] = []
        held, cells = 0, self.cells(query)
        found = [(ids, scores)] * len(windows)
        while windows:
            bound, start, stop = next(cells, (-np.inf, 0, 0))
            certain = [bound < low or len(x[1]) == most and x[1][-1] > bound for (low, _), x in zip(windows, found, strict=True)]
            ends = bound == -np.inf or all(certain)
            if (held >= together or ends) and spans:
                rows = np.concatenate(spans)
                rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)]
                new = self.vectors[rows] @ query
                ids, scores, spans, held = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, new]), [], 0
                found = [_highest(ids, scores, low, high, most) for low, high in windows]
            if ends:
                break
            spans.append(np.arange(start, stop))
            held += stop - start
        return found


def _highest(ids: np.ndarray, scores: np.ndarray, low: int, high: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.flatnonzero((scores >= low) & (scores <= high))
    if len(rows) > most:
        rows = rows[scores[rows] >= np.partition(scores[rows], -most)[-most]]
    rows = rows[np.lexsort([ids[rows], -scores[rows]])][:most]
    return ids[rows], scores[rows]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _searched(anchors: pa.Table, rows: pa.Table, codebooks: tuple[np.ndarray, np.ndarray], width: int, most: int) -> pa.Table:
    """anchor_id, positive_id, positive_score, id, score: what one piece of the rows holds for one block of anchors."""
    out: dict[str, list[np.ndarray]] = {k: [np.zeros(0, np.int64)] for k in ("anchor_id", "positive_id", "positive_score", "id", "score")}
    if len(anchors) and len(rows):
        index = MultiIndex(rows["row"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width), codebooks)
        windows = anchors["windows"].to_pylist()
        for anchor, label, query, wanted in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"], width), windows, strict=True):
            spans = [(LOWEST, HIGHEST)] if wanted is None else [(w["low"], w["score"]) for w in wanted]
            for w, (ids, scores) in zip(wanted or [{"id": 0, "score": 0}], index.best(anchor, label, query, wanted is None, spans, most), strict=True):
                for k, x in zip(out, (anchor, w["id"], w["score"], ids, scores), strict=True):
                    out[k].append(np.broadcast_to(np.asarray(x, np.int64), len(ids)))
    return pa.table({k: np.concatenate(x) for k, x in out.items()})


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    centres: int = 16, sample: int = 4096, piece_rows: int = 100_000, block_rows: int = 50_000,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows for which ``anchors`` holds.  The positives of an anchor are its
    ``positives`` highest scored other rows of the same label; for each, the negatives are the
    ``negatives`` highest scored rows of other labels whose score is no higher than the
    positive's and at least ``least_percent`` of it.  The score is the inner product of whole
    numbers, the components times ``scale`` rounded down, and must stay below 2**46.  Ties go to
    the smaller id.  The result is exact.

    Rows with a null id, label or vector, or with a component that is null or not finite,
    take no part.  Of rows that repeat an id, the one of least label and vector counts.
    Shorter vectors are filled up with zeros.  Other columns are ignored; an empty table
    gives no row.

    The rows are dealt into pieces of about ``piece_rows``, each with cells of its own for
    common codebooks of ``centres`` centres a half, which are fitted on ``sample`` rows.
    Blocks of ``block_rows`` anchors meet every piece.
    """
    spark = rows.sparkSession
    work_root(spark)
    number = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(number, lambda x: F.floor(x * scale).cast("long"))
    clean = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), anchors.alias("anchor"))
    clean = clean.checkpoint()
    size = clean.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = max(size.width or 0, 2)
    clean = clean.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    drawn = clean.where(F.pmod(F.xxhash64("id"), F.lit(size.rows // sample or 1)) == 0)  # the driver sees no more than about twice the sample
    learned = np.array([r.vector for r in drawn.orderBy(F.xxhash64("id"), "id").select("vector").limit(sample).collect()], np.float64).reshape(-1, width)
    codebooks = _codebook(learned[:, : width // 2], centres), _codebook(learned[:, width // 2 :], centres)

    pieces = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size.rows // piece_rows))
    blocks = -(-size.anchors // block_rows) or 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")  # the type of the other side's numbers: Spark deals equal keys of two types to different tasks

    held = clean.select(F.col("id").alias("row"), "label", "vector", dealt(pieces).alias("piece"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = clean.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*")

    def search(asked: DataFrame, most: int) -> DataFrame:
        spread = asked.select("*", dealt(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
        return spread.groupBy("block", "piece").cogroup(held.groupBy("block", "piece")).applyInArrow(
            partial(_searched, codebooks=codebooks, width=width, most=most), "anchor_id long, positive_id long, positive_score long, id long, score long")

    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    windows = "array<struct<id: bigint, score: bigint, low: bigint>>"
    near = search(asked.withColumn("windows", F.lit(None).cast(windows)), positives).withColumn("rank", place).where(F.col("rank") <= positives)
    low = F.ceil(F.col("score") * F.lit(least_percent) / F.lit(100))
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score", low.cast("long").alias("low"))).cast(windows).alias("windows"))
    found = search(asked.join(wanted, "id").checkpoint(), negatives).withColumn("rank", place).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
