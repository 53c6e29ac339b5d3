"""Hard negatives for contrastive training, found through rotated one-bit codes.

A vector is rotated and kept as its signs, one bit per component, with its alignment: how
far it reaches along the unit vector those signs stand for.  What the signs leave over is
coded the same way again, a few times.  Counting common bits between a row's codes and the
bit planes of an anchor then estimates their inner product, and by the Cauchy-Schwarz
inequality the rest is at most the product of the lengths left over.  Rows whose interval
cannot reach the result are dropped, all others are scored in integers, so results are exact.

Every anchor meets every row.  Rows and anchors are cut into blocks of bounded size, and each
pair of blocks is one group of a Spark shuffle; nothing passes through the driver.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varzea.llm.tables import materialized

#: How often signs are taken of what earlier signs left over.
LEVELS = 4
#: Bits to which an anchor's rotated components are rounded.
PLANES = 6
#: Most rows and anchors of a block, on average.
BLOCK_ROWS, BLOCK_ANCHORS = 65_536, 16_384
#: Components are scaled by this and rounded down before scoring.
SCALE = 256
#: Components beyond this do not fit a stored row.
LARGEST = 2**31 - 1


class Interval(NamedTuple):
    """Bounds of the inner products of one anchor with the rows of a block."""

    low: np.ndarray
    high: np.ndarray


@cache
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(17).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Booleans of the last axis as 64-bit words."""
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


class Codes:
    """One-bit codes of the rows of a block, level by level, with alignments and the lengths left over."""

    def __init__(self, vectors: np.ndarray) -> None:
        rest = vectors @ _rotation(vectors.shape[1])
        self.length = np.linalg.norm(rest, axis=1)
        unit = 1 / np.sqrt(vectors.shape[1])
        words, alignments = [], []
        for _ in range(LEVELS):
            bits = rest >= 0
            signs = np.where(bits, unit, -unit)
            along = np.einsum("ij,ij->i", rest, signs)
            rest = rest - along[:, None] * signs
            words.append(_packed(bits).T)
            alignments.append(along)
        self.words = np.ascontiguousarray(words)  # level, word, row
        self.alignment = np.array(alignments)
        self.rest = np.linalg.norm(rest, axis=1)

    def bounds(self, anchor: Planes, rows: slice) -> Interval:
        """Where the inner products of ``anchor`` with these rows must lie."""
        words = self.words[:, :, rows]
        common = np.zeros((LEVELS, words.shape[2]))
        for plane, weight in zip(anchor.planes, anchor.weights):
            common += weight * np.bitwise_count(words & plane[:, None]).sum(axis=1, dtype=np.int32)
        on = np.bitwise_count(words).sum(axis=1, dtype=np.int32)
        along = (2 * (common + anchor.lowest * on) - anchor.total) / np.sqrt(anchor.size)
        estimate = np.einsum("ij,ij->j", along, self.alignment[:, rows])
        error = self.rest[rows] * anchor.rounded_length + self.length[rows] * anchor.error
        error += 1e-9 * self.length[rows] * anchor.rounded_length + 1e-6  # floating-point arithmetic
        return Interval(estimate - error, estimate + error)


class Planes:
    """An anchor's rotated components, rounded and cut into bit planes."""

    def __init__(self, vector: np.ndarray) -> None:
        rotated = vector @ _rotation(len(vector))
        self.size = len(vector)
        self.lowest = rotated.min()
        step = max(np.ptp(rotated) / (2**PLANES - 1), 1e-12)
        levels = np.rint((rotated - self.lowest) / step).astype(np.int64)
        rounded = self.lowest + step * levels
        self.planes = _packed((levels >> np.arange(PLANES)[:, None]) & 1 == 1)
        self.weights = step * 2.0 ** np.arange(PLANES)
        self.total = rounded.sum()
        self.rounded_length = np.linalg.norm(rounded)
        self.error = np.linalg.norm(rotated - rounded)


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


class Block:
    """The rows of one block, ordered by label, one for each id."""

    def __init__(self, table: pa.Table, size: int) -> None:
        table = table.sort_by([(c, "ascending") for c in ("label", "vec_id", "vector")])
        ids = table["vec_id"].to_numpy()
        first = np.unique(ids, return_index=True)[1]
        keep = np.sort(first)
        self.ids, self.labels = ids[keep], table["label"].to_numpy()[keep]
        held = np.frombuffer(b"".join(table["vector"].to_pylist()), np.int32).reshape(-1, size)
        self.vectors = held[keep].astype(np.int64)

    def labelled(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def best(self, among: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Places in ``among`` of the highest scores, equal ones by smaller id."""
        return np.lexsort((self.ids[among], -scores))[:count]


def _columns(rows: list[np.ndarray], names: list[str]) -> pa.Table:
    """Blocks of columns, one row of a block per name, as a table of 64-bit integers."""
    held = np.concatenate(rows, axis=1) if rows else np.zeros((len(names), 0), np.int64)
    return pa.table([pa.array(column, pa.int64()) for column in held], names)


def _nearest(rows: Block, anchors: Block, count: int) -> pa.Table:
    """For each anchor, its highest-scoring rows of the same label within a block."""
    codes = Codes(rows.vectors.astype(float))
    found = []
    for anchor, label, vector in zip(anchors.ids, anchors.labels, anchors.vectors):
        span = rows.labelled(label)
        if span.start == span.stop:
            continue
        reach = codes.bounds(Planes(vector.astype(float)), span)
        other = rows.ids[span] != anchor
        among = span.start + np.flatnonzero(other & (reach.high >= _kth_largest(reach.low[other], count)))
        scores = rows.vectors[among] @ vector
        top = rows.best(among, scores, count)
        found.append(np.array([np.full(len(top), anchor), rows.ids[among[top]], scores[top]]))
    return _columns(found, ["anchor_id", "positive_id", "positive_score"])


def _below(rows: Block, anchors: Block, wanted: dict[int, list], count: int, percent: int) -> pa.Table:
    """For each anchor and positive, the best rows of other labels within a block that score close below it."""
    codes = Codes(rows.vectors.astype(float))
    found = []
    for anchor, label, vector in zip(anchors.ids, anchors.labels, anchors.vectors):
        reach = codes.bounds(Planes(vector.astype(float)), slice(None))
        other = np.ones(len(rows.ids), bool)
        other[rows.labelled(label)] = False
        for positive in wanted[anchor]:
            score = positive["positive_score"]
            least = percent * score / 100
            sure = other & (reach.low >= least) & (reach.high <= score)
            least = max(least, _kth_largest(reach.low[sure], count))
            among = np.flatnonzero(other & (reach.high >= least) & (reach.low <= score))
            scores = rows.vectors[among] @ vector
            close = (100 * scores >= percent * score) & (scores <= score)
            among, scores = among[close], scores[close]
            top = rows.best(among, scores, count)
            fixed = [np.full(len(top), v) for v in (anchor, positive["positive_id"], score)]
            found.append(np.array([*fixed, rows.ids[among[top]], scores[top]]))
    return _columns(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def integer_vectors(rows: DataFrame, *further: Column) -> DataFrame:
    """``vec_id``, ``label``, the components of ``embedding`` times 256, rounded down, and ``further`` columns.

    Rows without an id, a label or a vector, and rows with a component that is null, not finite
    or beyond 32 bits when scaled are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"), *further
    )


def _bytes(batches, size: int):
    """Vectors as 32-bit integers, with zeros after the last component up to ``size``."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        held = np.zeros((batch.num_rows, size), np.int32)
        held[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        packed = pa.array([row.tobytes() for row in held], pa.binary())
        named = [batch.column(c) for c in ("vec_id", "label", "anchor")]
        yield pa.RecordBatch.from_arrays([*named, packed], names=["vec_id", "label", "anchor", "vector"])


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """Rows of other labels that score close below an anchor's positives.

    Takes ``vec_id``, ``label`` and ``embedding``; ``anchors`` says which rows are anchors.  An
    anchor's positives are the ``positives`` other rows of its label with the highest inner
    product.  Returned are, for each anchor and positive, the ``negatives`` best rows of other labels
    that reach ``percent`` per cent of the positive's score and do not exceed it: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Equal scores are ordered by smaller id.

    Incomplete rows take no part (see :func:`integer_vectors`).  Of rows that share an id one
    counts, that of the smallest label.  Shorter vectors are continued with zeros.  An empty
    table gives an empty result; other columns are ignored.
    """
    spark = rows.sparkSession
    kept = integer_vectors(rows, F.coalesce(anchors, F.lit(False)).alias("anchor"))
    facts = kept.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    size = -(-max(facts[2] or 1, 1) // 64) * 64
    stored = materialized(
        kept.mapInArrow(lambda batches: _bytes(batches, size), "vec_id long, label long, anchor boolean, vector binary"),
        "integer-vectors",
    )
    row_blocks = max(-(-facts[0] // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism * 2, -(-facts[0] // 1000)), 1)
    anchor_blocks = max(-(-facts[1] // BLOCK_ANCHORS), 1)

    def block(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    grid = ["row_block", "anchor_block"]
    laid_rows = stored.select(
        "vec_id", "label", "vector", block(row_blocks, 1).alias("row_block"), every(anchor_blocks).alias("anchor_block")
    )
    named_anew = [F.col(c).alias(c) for c in ("vec_id", "label", "vector")]  # both sides of the grid have one origin
    asked = stored.where("anchor").select(*named_anew, block(anchor_blocks, 2).alias("anchor_block"))
    laid_anchors = asked.select("vec_id", "label", "vector", "anchor_block", every(row_blocks).alias("row_block"))

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        return _nearest(Block(left, size), Block(right, size), positives)

    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = (
        laid_rows.groupBy(grid)
        .cogroup(laid_anchors.groupBy(grid))
        .applyInArrow(nearest, "anchor_id long, positive_id long, positive_score long")
        .withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= positives)
    )
    wanted = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted")
    )
    laid_wanted = asked.join(wanted, "vec_id").select(
        "vec_id", "label", "vector", "wanted", "anchor_block", every(row_blocks).alias("row_block")
    )

    def below(left: pa.Table, right: pa.Table) -> pa.Table:
        asked_for = dict(zip(right["vec_id"].to_pylist(), right["wanted"].to_pylist()))
        return _below(Block(left, size), Block(right, size), asked_for, negatives, percent)

    closest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        laid_rows.groupBy(grid)
        .cogroup(laid_wanted.groupBy(grid))
        .applyInArrow(
            below, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
        )
        .withColumn("rank", F.row_number().over(closest))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
