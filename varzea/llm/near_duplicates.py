"""Near-duplicate documents by circulant MinHash, confirmed by exact Jaccard similarity.

A document is the set of its distinct five-word shingles.  One permutation
places shingles on a ring; a second one ranks the ring's places and is shifted
by one place for each further signature coordinate, so two permutations give the
whole signature.  Documents that agree on all rows of a band are candidates.

Candidates are never expanded into pairs of the whole corpus.  Equal sets form
one class with one representative; bands link representatives to the smallest id
they share a band with; the resulting clusters are compared exactly, in tiles of
bounded size, on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm import text_arrays as ta
from varzea.llm.graph import connected_components
from varzea.llm.tables import materialized, read_table

SHINGLE_WORDS = 5
#: Similarity that links documents unless told otherwise, and the one that only close copies reach.
MIN_PERCENT, CLOSE_PERCENT = 80, 85
#: Rows of a band, and how often a pair exactly at the wanted similarity may share no band.
ROWS, MISSED = 8, 3e-6
RING = 1 << 20
#: Shingles and documents of one block of a cluster; a tile compares two blocks.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 400_000, 1500


def bands_for(min_percent: float) -> int:
    """How many bands find pairs of this similarity: 40 at 85 %, 70 at 80 %."""
    agree = (min_percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


@cache
def _ranks(size: int) -> np.ndarray:
    """Row i holds the ranks of the ring's place i under every shift."""
    ranks = np.random.default_rng(11).permutation(RING).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: size - 1]]), size)


def shingle_sets(block: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block.

    A text of fewer than five words is one shingle; one without words is empty.
    """
    data, offsets = ta.utf8(block.column("text"))
    data = ta.LOWER[data]
    words = ta.find_words(data, offsets, ta.UNSPACED)
    hashes = ta.hash_spans(data, words.start, words.end)
    runs = ta.hash_runs(hashes, SHINGLE_WORDS)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(runs[start : end - SHINGLE_WORDS + 1])
        elif end > start:
            yield ta.hash_runs(hashes[start:end], int(end - start))
        else:
            yield hashes[:0]


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` coordinates of the circulant MinHash signature of a non-empty set."""
    places = (ta.mix(shingles) % np.uint64(RING)).astype(np.int64)
    parts = [_ranks(size)[places[i : i + 2048]].min(axis=0) for i in range(0, len(places), 2048)]
    return np.minimum.reduce(parts)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = coordinates.reshape(-1, ROWS).astype(np.uint64) + np.uint64(1)
    keys = (rows * ta.powers(ROWS + 1)[1 : ROWS + 1]).sum(axis=1, dtype=np.uint64)
    return ta.mix(keys + np.arange(len(rows), dtype=np.uint64)).view(np.int64)


def _sketcher(n_bands: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.text_blocks(batches):
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(block):
                sizes.append(len(shingles))
                if len(shingles):
                    places = ta.powers(len(shingles) + 1)[1 : len(shingles) + 1]
                    pair = np.array([(shingles * places).sum(dtype=np.uint64), np.bitwise_xor.reduce(ta.mix(shingles))])
                    digests.append(pair.tobytes())
                    bands.append(band_keys(signature(shingles, n_bands * ROWS)))
                else:
                    digests.append(None)
                    bands.append(np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands), pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return sketch


def linked_groups(sets: list[np.ndarray], min_percent: float = CLOSE_PERCENT) -> np.ndarray:
    """For each set the index of the first set it is linked to, directly or through others."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((count, count), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        present = np.zeros((count, width), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present @ present.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common >= min_percent * either
    np.fill_diagonal(linked, True)
    group = np.arange(count)
    while True:
        lowest = np.array([group[row].min() for row in linked])
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == group).all():
            return group
        group = lowest


def _confirmer(min_percent: float) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each tile; a tile's rows arrive together."""
        held: tuple | None = None
        ids: list[int] = []
        sets: list[np.ndarray] = []

        def links() -> pa.RecordBatch:
            group = linked_groups(sets, min_percent)
            pairs = {(ids[i], ids[g]) for i, g in enumerate(group) if i != g}
            return pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], names=["a", "b"]
            )

        for block in ta.text_blocks(batches):
            keys = zip(*(block.column(c).to_pylist() for c in ("cluster", "low", "high")))
            for key, doc_id, shingles in zip(keys, block.column("node").to_pylist(), shingle_sets(block)):
                if key != held and ids:
                    yield links()
                    ids, sets = [], []
                held = key
                ids.append(doc_id)
                sets.append(shingles)
        if ids:
            yield links()

    return confirm


def near_duplicates(documents: DataFrame, min_percent: float = MIN_PERCENT) -> DataFrame:
    """Group documents that share at least ``min_percent`` of their distinct shingles.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns for each row
    ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest id that links
    reach, itself included) and ``kept`` (the row is its group's representative).

    Null or wordless texts have an empty set and are linked with nothing.  Rows
    without an id match only rows with an equal set.  Repeated rows stay, all with
    the same answer.
    """
    sketches = materialized(
        documents.select("doc_id", "text").mapInArrow(
            _sketcher(bands_for(min_percent)), "doc_id long, n_shingles long, set_key binary, bands array<long>"
        ),
        "sketches",
    )
    classes = materialized(
        sketches.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "classes",
    )
    nodes = classes.where("node is not null")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    meetings = banded.join(crowded, "band").select(F.col("node").alias("a"), F.col("low").alias("b"))
    clusters = connected_components(meetings).withColumnRenamed("component", "cluster")

    members = clusters.join(nodes.select("node", "n_shingles").distinct(), "node")
    sizes = members.groupBy("cluster").agg(
        F.greatest(
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)
        ).cast("int").alias("blocks")
    )
    tiles = (
        clusters.join(sizes, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
        )
    )
    texts = documents.select(F.col("doc_id").alias("node"), "text")
    links = (
        texts.join(tiles, "node")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
        .mapInArrow(_confirmer(min_percent), "a long, b long")
    )
    groups = connected_components(links)

    answers = classes.join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(answers, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of close copies among all documents of a corpus folder."""
    return near_duplicates(read_table(spark, folder, "documents"), CLOSE_PERCENT)
