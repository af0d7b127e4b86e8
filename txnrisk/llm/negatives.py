"""Hard negatives by angular triangle filtering.

The angles of every vector to a few reference directions are stored.  Two
vectors with angles s and t to one direction are between |s - t| and s + t
apart, which bounds their inner product; only where those bounds meet the
scores that are looked for are products computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import keeper
from txnrisk.llm.vectors import as_lists, is_finite, matrix, one_per_id, spread_directions

#: Rows of a block; a task compares one block of anchors with one of rows.
BLOCK_ROWS = 4096
#: Neighbouring rows whose angles are bounded together.
WINDOW_ROWS = 128
#: Anchors compared at once within a block, so that a task holds a few tens of MB.
ANCHORS_AT_ONCE = 512
#: Reference directions, chosen from this many vectors; they decide how much is skipped, never what is found.
DIRECTIONS, SAMPLE_ROWS = 16, 4096
#: Longest vector whose products fit 64 bits.
MAX_NORM = 2.0**31
#: More than the rounding error of a stored angle.
SLACK = 1e-6


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers, in the shortest type that holds them."""
    largest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def angles_to(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each row to each direction; 0 for a zero vector."""
    norms = np.linalg.norm(rows, axis=1)
    return np.arccos(np.clip(rows @ directions.T / np.where(norms > 0, norms, 1)[:, None], -1, 1)) * (norms > 0)[:, None]


def score_bounds(norms: np.ndarray, angles: np.ndarray, row_norms: np.ndarray, row_angles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest product of each anchor with the rows of each window; windows begin at ``starts``."""
    low, high = np.minimum.reduceat(row_angles, starts), np.maximum.reduceat(row_angles, starts)
    least_norm, most_norm = np.minimum.reduceat(row_norms, starts), np.maximum.reduceat(row_norms, starts)
    near, far = np.zeros((len(norms), len(starts))), np.full((len(norms), len(starts)), np.pi)
    for k in range(angles.shape[1]):
        own = angles[:, k, None]
        near = np.maximum(near, np.maximum(low[:, k] - own, own - high[:, k]))
        last, first = own + high[:, k], own + low[:, k]
        far = np.minimum(far, np.where(last < np.pi, last, np.where(first > np.pi, 2 * np.pi - first, np.pi)))
    top, bottom = np.cos(np.clip(near - SLACK, 0, np.pi)), np.cos(np.clip(far + SLACK, 0, np.pi))
    top = np.where(top > 0, top * most_norm, top * least_norm) * norms[:, None]
    bottom = np.where(bottom > 0, bottom * least_norm, bottom * most_norm) * norms[:, None]
    return bottom - 1e-9 * np.abs(bottom) - 1e-6, top + 1e-9 * np.abs(top) + 1e-6


def _best(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest fitting scores of each row, ties by smaller id."""
    if scores.dtype == np.int64:
        masked = np.where(fits, scores, np.iinfo(np.int64).min)
    else:
        masked = np.where(fits, scores, -np.inf)
    if scores.shape[1] > count:
        fits = fits & (masked >= np.partition(masked, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(fits)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _scored(anchors: pa.Table, rows: pa.Table, dim: int, lowest: np.ndarray, highest: np.ndarray):
    """Products of a few anchors at a time with the rows whose bounds meet the scores from ``lowest`` to ``highest``.

    Yields the anchors' slice, a matrix of products, and which of them were computed.
    """
    starts = np.arange(0, rows.num_rows, WINDOW_ROWS)
    sides = [(matrix(t["vector"], dim), np.asarray(t["norm"]), matrix(t["angles"], t["angles"].combine_chunks().value_lengths()[0].as_py())) for t in (anchors, rows)]
    (a, a_norms, a_angles), (b, b_norms, b_angles) = sides
    for at in range(0, len(a), ANCHORS_AT_ONCE):
        few = slice(at, at + ANCHORS_AT_ONCE)
        bottom, top = score_bounds(a_norms[few], a_angles[few], b_norms, b_angles, starts)
        meets = (top >= lowest[few, None]) & (bottom <= highest[few, None])
        wanted = np.repeat(meets, np.diff(np.r_[starts, len(b)]), axis=1)
        used = np.flatnonzero(wanted.any(axis=0))
        found = products(a[few], b[used])
        scores = np.zeros(wanted.shape, found.dtype)
        scores[:, used] = found
        yield few, scores, wanted


def _blocks(df: DataFrame, mine: str, other: str, others: int):
    """``df`` once for each of the other side's blocks, grouped by both blocks."""
    return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("row_block", "anchor_block")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component x counts as floor(scale * x) and a pair scores its integer inner
    product; higher scores come first, then smaller ids.  The positives of an
    anchor are the first other rows of its label.  For each, the first rows of
    other labels whose score is within ``percent`` of the positive's are returned.

    ``is_anchor`` chooses the anchors; each block of them is compared with every
    block of rows, and a task holds one of each.  Rows without an id, a label or a
    finite vector, and vectors longer than 2**31 after scaling, take no part;
    rows repeated with an id count once.  Short vectors are padded with zeros.  An
    empty table, or no anchor, gives no rows.
    """
    keep = keeper(vectors.sparkSession, "hard_negatives")
    rows = vectors.where(is_finite(F.col(vector_col)) & F.col(label_col).isNotNull())
    rows = one_per_id(rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "id")
    rows = keep(rows, "rows")
    size = rows.agg(F.count("*"), F.max(F.size("vector")), F.count(F.when(F.col("anchor"), 1))).first()
    dim, row_blocks, anchor_blocks = max(size[1] or 1, 1), -(-size[0] // BLOCK_ROWS) or 1, -(-size[2] // BLOCK_ROWS) or 1
    sample = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).collect()]
    directions = spread_directions(np.floor(matrix(pa.array(sample, pa.list_(pa.float64())), dim) * scale), DIRECTIONS)
    if not len(directions):
        directions = np.eye(1, dim)

    def measure(batches):
        for batch in batches:
            whole = np.floor(matrix(batch["vector"], dim) * scale)
            angles = angles_to(whole, directions)
            nearest = angles.argmin(axis=1)
            columns = [batch["id"], batch["label"], batch["anchor"], as_lists(whole), pa.array(np.linalg.norm(whole, axis=1)), as_lists(angles), pa.array(nearest), pa.array(angles.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "anchor", "vector", "norm", "angles", "nearest", "angle"])

    schema = "id long, label string, anchor boolean, vector array<double>, norm double, angles array<double>, nearest long, angle double"
    measured = rows.select(F.col("id").cast("long"), "label", "anchor", "vector").mapInArrow(measure, schema).where(F.col("norm") < MAX_NORM)
    number = F.monotonically_increasing_id()
    measured = keep(measured.withColumn("row_block", (number % row_blocks).cast("int")).withColumn("anchor_block", (number % anchor_blocks).cast("int")), "measured")
    others = measured.drop("anchor", "anchor_block")
    anchors = measured.where("anchor").select("id", "label", "vector", "norm", "angles", "anchor_block")

    def find_positives(key, some: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and rows.num_rows:
            rows = rows.sort_by([("nearest", "ascending"), ("angle", "ascending")])
            ids, labels, own, own_labels = (np.asarray(c) for c in (rows["id"], rows["label"], some["id"], some["label"]))
            anything = np.full(some.num_rows, np.inf)
            for few, scores, wanted in _scored(some, rows, dim, -anything, anything):
                fits = wanted & (own_labels[few, None] == labels) & (own[few, None] != ids)
                a, b = _best(scores, fits, ids, positives)
                found.append((own[few][a], ids[b], scores[a, b].astype(np.int64)))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    met = _blocks(anchors, "anchor_block", "row_block", row_blocks).cogroup(_blocks(others, "row_block", "anchor_block", anchor_blocks))
    near = met.applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = keep(near.withColumn("place", place).where(F.col("place") <= positives), "positives")
    lists = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("p"))
    asking = anchors.join(lists, F.col("id") == F.col("anchor_id")).select(*anchors.columns, F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores"))
    asking = keep(asking, "asking")

    def find_negatives(key, some: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and rows.num_rows:
            rows = rows.sort_by([("nearest", "ascending"), ("angle", "ascending")])
            ids, labels, own, own_labels = (np.asarray(c) for c in (rows["id"], rows["label"], some["id"], some["label"]))
            counts = np.asarray(some["positive_ids"].combine_chunks().value_lengths())
            has = np.arange(positives) < counts[:, None]
            partner, goal = np.zeros(has.shape, np.int64), np.zeros(has.shape, np.int64)
            partner[has], goal[has] = (np.asarray(some[c].combine_chunks().flatten()) for c in ("positive_ids", "positive_scores"))
            # Whole numbers: -(-x // 100) rounds up, x // 100 down.
            first, last = -(-percent[0] * goal // 100), percent[1] * goal // 100
            has &= first <= last
            lowest, highest = np.where(has, first, np.inf).min(axis=1), np.where(has, last, -np.inf).max(axis=1)
            for few, scores, wanted in _scored(some, rows, dim, lowest, highest):
                wanted &= own_labels[few, None] != labels
                for k in range(positives):
                    fits = wanted & has[few, k, None] & (scores >= first[few, k, None]) & (scores <= last[few, k, None])
                    a, b = _best(scores, fits, ids, negatives)
                    found.append((own[few][a], partner[few, k][a], goal[few, k][a], ids[b], scores[a, b].astype(np.int64)))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    met = _blocks(asking, "anchor_block", "row_block", row_blocks).cogroup(_blocks(others, "row_block", "anchor_block", anchor_blocks))
    hard = met.applyInArrow(find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    hard = hard.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    """Pieces of columns of long integers as one table."""
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.array([], np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)
