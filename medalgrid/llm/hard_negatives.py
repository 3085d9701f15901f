"""Find hard negatives: vectors of another label that score close to an anchor's positives.

Anchors are compared with all vectors block by block. Every block stores its
vectors' angles to a few reference directions and keeps vectors with similar
angles together in tiles. By the triangle inequality on the sphere, the angles
of an anchor and of a tile bound the cosines between them; times the norms, and
widened by more than any rounding error, they bound the scores. A tile is
scored, in exact whole numbers, only where these bounds overlap the scores that
an anchor still looks for.

Positives are found first, and each gives a window of scores for its negatives.
Blocks return a few best matches per anchor, and windows by anchor pick the best.

Defined results for odd input: rows without ``vec_id``, label or vector, or with a
null or non-finite component, take no part; rows that share a ``vec_id`` have to be
copies and count once; equal scores are ordered by ``vec_id``; anchors without
positives, or positives without negatives, give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.llm.exchange import shard_count
from medalgrid.llm.vectors import whole_vectors

SCALE = 256
#: Rows and anchors that meet in one task at most, on average.
BLOCK_ROWS = 1 << 16
BLOCK_ANCHORS = 1 << 13
TILE = 256
REFERENCES = 16
#: Matches held before they are cut back to the best of each anchor.
HELD = 1 << 21
#: Added to angles, far above the error of an arc cosine in double precision.
ANGLE_SLACK = 1e-6
#: Beyond every score.
_FAR = 1 << 53

_ROWS = "vec_id long, label long, vector array<int>"


def _whole_rows(vectors: DataFrame, scale: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matrix = whole_vectors(batch.column("embedding"), scale)
            if len(rows):
                lists = pa.FixedSizeListArray.from_arrays(pa.array(matrix.astype(np.int32).ravel()), matrix.shape[1]).cast(pa.list_(pa.int32()))
                ids, labels = (batch.column(name).take(pa.array(rows)) for name in ("vec_id", "label"))
                yield pa.RecordBatch.from_arrays([ids, labels, lists], names=["vec_id", "label", "vector"])

    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
    return known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(run, _ROWS)


def _matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(np.float64)


def _angles(matrix: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(matrix @ references.T / np.maximum(norms, 1)[:, None], -1, 1))


def _score_bounds(angles: np.ndarray, norms: np.ndarray, tile_angles: np.ndarray, tile_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with the vectors of a tile."""
    small, large = tile_angles.min(axis=0), tile_angles.max(axis=0)
    near = np.maximum(np.maximum(angles - large, small - angles).max(axis=1) - ANGLE_SLACK, 0)
    far = np.minimum(np.minimum(angles + large, 2 * np.pi - angles - small).min(axis=1) + ANGLE_SLACK, np.pi)
    low, high = np.cos(far), np.cos(near)
    shortest, longest = tile_norms.min(), tile_norms.max()
    low *= norms * np.where(low > 0, shortest, longest)
    high *= norms * np.where(high > 0, longest, shortest)
    slack = 1 + 1e-9 * norms * longest
    return low - slack, high + slack


class _Best:
    """The best matches of every window so far."""

    def __init__(self, lowest: np.ndarray, count: int) -> None:
        self.lowest, self.count = lowest, count
        self.parts: list[tuple[np.ndarray, ...]] = [(np.zeros(0, dtype=np.int64),) * 3]
        self.held = 0

    def add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.parts.append((windows, scores.astype(np.int64), ids))
        self.held += len(windows)
        if self.held > HELD:
            self.cut()

    def cut(self) -> tuple[np.ndarray, ...]:
        windows, scores, ids = (np.concatenate(column) for column in zip(*self.parts))
        order = np.lexsort((ids, -scores, windows))
        windows, scores, ids = windows[order], scores[order], ids[order]
        rank = np.arange(len(windows)) - np.searchsorted(windows, windows)
        last = rank == self.count - 1
        flat = self.lowest.reshape(-1)
        flat[windows[last]] = np.maximum(flat[windows[last]], scores[last])
        best = rank < self.count
        self.parts = [(windows[best], scores[best], ids[best])]
        self.held = 0
        return self.parts[0]


def _matches(anchors: pa.Table, rows: pa.Table, references: np.ndarray, count: int, same_label: bool) -> pa.Table:
    """Best ``count`` rows of a block for each anchor's windows of scores, by the same or another label."""
    ids, first = np.unique(rows.column("vec_id").to_numpy(), return_index=True)
    labels, matrix = rows.column("label").to_numpy()[first], _matrix(rows)[first]
    norms = np.linalg.norm(matrix, axis=1)
    angles = _angles(matrix, norms, references)
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1), labels))
    ids, labels, matrix, norms, angles = (x[order] for x in (ids, labels, matrix, norms, angles))

    anchor_ids, anchor_labels, anchor_matrix = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors)
    anchor_norms = np.linalg.norm(anchor_matrix, axis=1)
    anchor_angles = _angles(anchor_matrix, anchor_norms, references)
    lowest, highest = _matrix(anchors, "lowest"), _matrix(anchors, "highest")
    width = lowest.shape[1]
    best = _Best(lowest, count)
    for start in range(0, len(ids), TILE):
        tile = slice(start, start + TILE)
        low, high = _score_bounds(anchor_angles, anchor_norms, angles[tile], norms[tile])
        wanted = ((high[:, None] >= lowest) & (low[:, None] <= highest)).any(axis=1)
        one_label = labels[tile][0] == labels[tile][-1]
        if same_label:
            wanted &= (anchor_labels >= labels[tile][0]) & (anchor_labels <= labels[tile][-1])
        elif one_label:
            wanted &= anchor_labels != labels[tile][0]
        live = np.flatnonzero(wanted)
        if not len(live):
            continue
        scores = anchor_matrix[live] @ matrix[tile].T
        fits = (anchor_labels[live][:, None] == labels[tile]) == same_label
        fits &= anchor_ids[live][:, None] != ids[tile]
        for window in range(width):
            inside = fits & (scores >= lowest[live, window][:, None]) & (scores <= highest[live, window][:, None])
            found, column = np.nonzero(inside)
            best.add(live[found] * width + window, scores[found, column], ids[tile][column])
    windows, scores, found = best.cut()
    columns = [anchor_ids[windows // width], windows % width, found, scores]
    return pa.table([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "window", "vec_id", "score"])


def _search(anchors: DataFrame, rows: DataFrame, references: np.ndarray, blocks: tuple[int, int], count: int, same_label: bool) -> DataFrame:
    """Best matches of each anchor's windows among all rows. ``blocks`` says how many blocks of anchors and of rows meet."""
    groups, parts = blocks
    copies = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = anchors.select("*", part_of(groups).alias("anchor_block"), copies(parts).alias("row_block")).groupBy("anchor_block", "row_block")
    right = rows.select("*", copies(groups).alias("anchor_block"), part_of(parts).alias("row_block")).groupBy("anchor_block", "row_block")

    def meet(some: pa.Table, others: pa.Table) -> pa.Table:
        if not len(some) or not len(others):
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "window", "vec_id", "score")})
        return _matches(some, others, references, count, same_label)

    found = left.cogroup(right).applyInArrow(meet, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
    scale: int = SCALE,
) -> DataFrame:
    """Best-scoring rows of other labels for each positive of each anchor.

    ``anchors`` says which rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) are anchors. A negative's
    score lies between the two percentages of the positive's score, both included.
    """
    rows = _whole_rows(vectors, scale)
    chosen = _whole_rows(vectors.where(anchors), scale).dropDuplicates(["vec_id"])
    sample = rows.limit(REFERENCES).select("vector").toArrow()  # any directions give right results
    directions = _matrix(sample) if len(sample) else np.ones((1, 1))
    directions /= np.maximum(np.linalg.norm(directions, axis=1), 1)[:, None]
    total, asked = vectors.count(), vectors.where(anchors).count()
    blocks = -(-asked // BLOCK_ANCHORS) or 1, max(-(-total // BLOCK_ROWS), shard_count(vectors.sparkSession))

    anything = chosen.select("*", F.array(F.lit(-_FAR)).alias("lowest"), F.array(F.lit(_FAR)).alias("highest"))
    near = _search(anything, rows, directions, blocks, positives, True)
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("positives"))
    # Missing positives get a window that no score is in.
    at = lambda k, value, other: F.coalesce(value(F.get("positives", F.lit(k))["score"]), F.lit(other)).cast("long")
    lowest = [at(k, lambda score: F.ceil(score * lowest_percent / 100), _FAR) for k in range(positives)]
    highest = [at(k, lambda score: F.floor(score * highest_percent / 100), -_FAR) for k in range(positives)]
    windows = chosen.join(listed, "vec_id").select("vec_id", "label", "vector", F.array(*lowest).alias("lowest"), F.array(*highest).alias("highest"))
    hard = _search(windows, rows, directions, blocks, negatives, False)
    named = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
