"""Document fingerprints that tell which paragraph pieces two versions do not share.

A fingerprint is an invertible Bloom lookup table over the digests of a text's pieces.
Subtracting two of them cancels what the texts share; peeling the rest recovers the
digests that only one of them has.  Where too many differ for the table, a larger one
is built and peeled, until all are recovered.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm import text_arrays as ta
from varzea.llm.tables import read_table

#: Every digest is in one cell of each part.
PARTS = 3
#: Cells of each part of a stored fingerprint.
CELLS = 8
#: A paragraph is cut after words whose hash is divisible by this, so an edit stays local.
CUT = 4
#: Documents that are neighbours by id and compared in one task, and the most such groups.
GROUP_DOCUMENTS, MOST_GROUPS = 2000, 20_000


class Pieces(NamedTuple):
    """Distinct digests of the pieces of each text, and the text (row) each belongs to."""

    row: np.ndarray
    digest: np.ndarray
    texts: int


def pieces(texts: pa.Array) -> Pieces:
    """Cut texts into pieces: paragraphs end at line breaks, long ones also after certain words.

    A piece that a text repeats counts once for every occurrence.
    """
    data, offsets = ta.utf8(texts)
    words = ta.find_words(data, offsets, ta.UNSPACED)
    hashes = ta.hash_spans(data, words.start, words.end)
    if not len(hashes):
        return Pieces(np.zeros(0, np.int64), hashes, len(texts))
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    starts = np.ones(len(hashes), bool)
    starts[1:] = (hashes[:-1] % np.uint64(CUT) == 0) | (breaks[words.start[1:]] > breaks[words.end[:-1]])
    starts[words.first[:-1][words.counts() > 0]] = True
    first = np.flatnonzero(starts)
    within = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    digest = ta.mix(np.add.reduceat(hashes * ta.powers(int(within.max()) + 2)[within + 1], first))
    row = words.rows()[first]
    order = np.lexsort((digest, row))
    digest, row = digest[order], row[order]
    fresh = np.ones(len(digest), bool)
    fresh[1:] = (digest[1:] != digest[:-1]) | (row[1:] != row[:-1])
    group = np.flatnonzero(fresh)
    repeat = np.arange(len(digest)) - np.repeat(group, np.diff(np.append(group, len(digest))))
    return Pieces(row, ta.mix(digest + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), len(texts))


class Tables:
    """One lookup table for each text: counts, digest sums and check sums by part and cell."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.count = np.zeros((texts, PARTS, cells), np.int64)
        self.sum = np.zeros((texts, PARTS, cells), np.uint64)
        self.check = np.zeros((texts, PARTS, cells), np.uint64)

    def add(self, row: np.ndarray, digest: np.ndarray, sign: np.ndarray | int) -> None:
        sign = np.broadcast_to(np.asarray(sign, np.int64), row.shape)
        factor = sign.astype(np.uint64)  # -1 wraps around, as the sums do
        check = _check(digest)
        for part in range(PARTS):
            cell = (row * PARTS + part) * self.cells + (ta.mix(digest + np.uint64(part + 1)) % np.uint64(self.cells)).astype(np.int64)
            np.add.at(self.count.reshape(-1), cell, sign)
            np.add.at(self.sum.reshape(-1), cell, digest * factor)
            np.add.at(self.check.reshape(-1), cell, check * factor)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Recover digests until no cell holds a single one.

        Returns how many each table gave, and which tables are empty afterwards.
        """
        recovered = np.zeros(len(self.count), np.int64)
        while True:
            row, part, cell = np.nonzero(np.abs(self.count) == 1)
            sign = self.count[row, part, cell]
            digest = self.sum[row, part, cell] * sign.astype(np.uint64)
            pure = _check(digest) * sign.astype(np.uint64) == self.check[row, part, cell]
            if not pure.any():
                break
            found = np.zeros(int(pure.sum()), [("row", np.int64), ("digest", np.uint64), ("sign", np.int64)])
            found["row"], found["digest"], found["sign"] = row[pure], digest[pure], sign[pure]
            found = np.unique(found)
            np.add.at(recovered, found["row"], 1)
            self.add(found["row"], found["digest"], -found["sign"])
        return recovered, ~(self.count.any(axis=(1, 2)) | self.sum.any(axis=(1, 2)))


def _check(digest: np.ndarray) -> np.ndarray:
    return ta.mix(digest ^ np.uint64(0xA5A5A5A5A5A5A5A5)) & np.uint64(0xFFFFFFFF)


def fingerprints(held: Pieces) -> list[str]:
    """The stored form of each text's table."""
    tables = Tables(held.texts, CELLS)
    tables.add(held.row, held.digest, 1)
    fields = (tables.count.astype("<u2"), tables.sum.astype("<u8"), tables.check.astype("<u4"))
    return [base64.b64encode(b"".join(f[i].tobytes() for f in fields)).decode() for i in range(held.texts)]


def likeness(left: Pieces, right: Pieces) -> np.ndarray:
    """Share of pieces that two texts have in common, for each pair of rows; 1 where both have none."""
    sizes = np.bincount(left.row, minlength=left.texts) + np.bincount(right.row, minlength=left.texts)
    differing = np.zeros(left.texts, np.int64)
    open_ = np.arange(left.texts)
    cells = CELLS
    while len(open_):
        place = np.full(left.texts, -1)
        place[open_] = np.arange(len(open_))
        tables = Tables(len(open_), cells)
        for held, sign in ((left, 1), (right, -1)):
            row = place[held.row]
            tables.add(row[row >= 0], held.digest[row >= 0], sign)
        recovered, emptied = tables.peel()
        differing[open_[emptied]] = recovered[emptied]
        open_ = open_[~emptied]
        cells *= 4
    return np.where(sizes > 0, 1 - differing / np.maximum(sizes, 1), 1.0)


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the next text's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order within their group; a group's last row only follows the others."""
    held: tuple | None = None
    for block in ta.text_blocks(batches):
        rows = list(zip(*(block.column(c).to_pylist() for c in ("part", "doc_id", "text", "ahead"))))
        rows = [held, *rows] if held else rows
        held = rows[-1]
        pairs = [(a[1], a[2] or "", b[2] or "") for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[3]]
        if not pairs:
            continue
        edited = [edited_text(text, following) for _, text, following in pairs]
        own, changed, other = (
            pieces(pa.array(texts, pa.large_string())) for texts in ([p[1] for p in pairs], edited, [p[2] for p in pairs])
        )
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([p[0] for p in pairs], pa.int64()),
                pa.array([len(p[1]) for p in pairs], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                pa.array(fingerprints(own)),
                pa.array(fingerprints(changed)),
                pa.array(likeness(own, changed)),
                pa.array(likeness(own, other)),
            ],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited version of it.

    The edited version ends with the beginning of the next document by id (the first one
    after the last).  Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness (0 to 1) to the
    edited version, ``near_edited``, and to the next document, ``near_next``.

    Null texts are empty; empty texts are alike.  Rows without an id come last, rows of
    equal id are ordered by text, and a single document follows itself.  Other columns
    are ignored.

    Neighbours by id meet in one task: ids are cut into ranges, and each range also gets
    a copy of the first document after it.
    """
    spark = documents.sparkSession
    keyed = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("key")
    )
    groups = min(MOST_GROUPS, -(-keyed.count() // GROUP_DOCUMENTS))
    cuts = keyed.select(F.col("key").cast("double")).approxQuantile("key", [i / groups for i in range(1, groups)], 0.2 / max(groups, 1)) if groups > 1 else []
    bounds = [float("-inf"), *sorted(set(cuts)), float("inf")]
    ranges = Bucketizer(splits=bounds, inputCol="place", outputCol="part") if len(bounds) > 2 else None

    def ranged(rows: DataFrame) -> DataFrame:
        if ranges is None:
            return rows.withColumn("part", F.lit(0))
        return ranges.transform(rows.withColumn("place", F.col("key").cast("double"))).withColumn("part", F.col("part").cast("int")).drop("place")

    firsts = ranged(keyed.select("key")).groupBy("part").agg(F.min("key").alias("key")).orderBy("part").collect()
    before = [(row.key, firsts[i - 1].part) for i, row in enumerate(firsts)]  # as many as there are ranges
    ahead = keyed.join(F.broadcast(spark.createDataFrame(before, "key long, part int")), "key")
    return (
        ranged(keyed)
        .withColumn("ahead", F.lit(False))
        .unionByName(ahead.withColumn("ahead", F.lit(True)))
        .repartition("part")
        .sortWithinPartitions("part", "ahead", "key", "text")
        .select("part", "doc_id", "text", "ahead")
        .mapInArrow(
            _compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of a corpus folder and of their edited versions."""
    return compare_versions(read_table(spark, folder, "documents"))
