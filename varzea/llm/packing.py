"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only lengths matter to a packing, and below the sequence length there are at most as many
different ones as a sequence has tokens.  So Spark counts pieces by length, the plan is made from
that bounded table, and Spark gives each piece the next free place planned for its length.

The plan is a linear grouping scheme.  Large lengths are sorted into groups of equal size and
rounded up to the largest of their group; a linear program over the few sizes left
finds how often to use each combination; the actual lengths then take the places, and what room
they leave is filled with small pieces, best fit first.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm import text_arrays as ta
from varzea.llm.tables import materialized, read_table

SEQUENCE_TOKENS = 1024
#: Id that ends each document.
END_ID = 2
#: Groups of large lengths, and the share of a sequence from which a length is large.
GROUPS, LARGE = 1024, 1 / 8
#: How far above the fewest sequences the linear program may stop.
SPARE = 5e-4
#: Most combinations that the linear program tries.
STEPS = 500
#: Vocabulary file below the tokenizer folder, how it splits texts, and its marker with the marker's id.
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER = {"<|endoftext|>": 50256}


class Pattern(NamedTuple):
    """Lengths that share a sequence, and how many sequences are filled like that."""

    lengths: tuple[int, ...]
    count: int


def _best_combination(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size (ascending) for the highest total value that fits the capacity."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(sizes[0], capacity + 1):
        totals = best[room - sizes[: fitting[room]]] + values[: fitting[room]]
        top = int(totals.argmax())
        if totals[top] > best[room - 1]:
            best[room], last[room] = totals[top], top
        else:
            best[room] = best[room - 1]
    chosen = np.zeros(len(sizes), np.int64)
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            chosen[last[room]] += 1
            room -= sizes[last[room]]
    return chosen


def _first_combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """One combination per size and how often it is used, meeting the demand exactly.

    Largest sizes first, each combination is used until it exhausts a size.  Later ones
    do without that size, so the combinations are independent.
    """
    columns, amounts = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes))
    left = demand.astype(float)
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        chosen = np.zeros(len(sizes))
        room = capacity
        for i in np.flatnonzero(open_)[::-1]:
            if sizes[i] <= room:
                chosen[i] = min(room // sizes[i], max(1, left[i]))
                room -= int(chosen[i]) * sizes[i]
        uses = np.where(chosen > 0, left / np.maximum(chosen, 1), np.inf)
        out = int(uses.argmin())
        columns[:, out], amounts[out] = chosen, uses[out]
        left = np.maximum(left - uses[out] * chosen, 0)
        open_[out] = False
    return columns, amounts


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes (ascending) that meet nearly the whole demand with few sequences.

    Column generation: a knapsack finds the combination that saves most at the current prices, which
    replaces another, until none saves much or ``STEPS`` are done.  Any step leaves a
    valid plan.  Counts are rounded down, so a few pieces stay over.
    """
    columns, amounts = _first_combinations(sizes, demand, capacity)
    inverse = np.linalg.inv(columns)
    for _ in range(STEPS):
        prices = inverse.sum(axis=0)
        new = _best_combination(prices, sizes, capacity)
        if prices @ new <= 1 + SPARE:
            break
        change = inverse @ new
        limits = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limits.argmin())
        columns[:, out] = new
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        amounts = np.maximum(inverse @ demand, 0)
    whole = np.floor(amounts + 1e-6).astype(np.int64)
    return [(columns[:, i].astype(np.int64), int(n)) for i, n in enumerate(whole) if n]


class _Runs:
    """Pieces of one group, longest first, as runs of equal length."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray) -> None:
        self.runs = [[int(length), int(n)] for length, n in zip(lengths, counts) if n]

    def take(self, count: int) -> list[tuple[int, int]]:
        taken = []
        while count and self.runs:
            length, held = self.runs[-1]
            used = min(count, held)
            taken.append((length, used))
            count -= used
            self.runs[-1][1] -= used
            if used == held:
                self.runs.pop()
        return taken


def _side_by_side(slots: list[list[tuple[int, int]]]) -> Iterator[Pattern]:
    """Patterns made by laying equally long lists of runs next to each other."""
    ends = [np.cumsum([n for _, n in slot]) for slot in slots]
    start = 0
    for stop in np.unique(np.concatenate(ends)):
        lengths = tuple(slot[int(np.searchsorted(end, start, side="right"))][0] for slot, end in zip(slots, ends))
        yield Pattern(lengths, int(stop) - start)
        start = int(stop)


def _fill(patterns: list[Pattern], counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Put the counted lengths, longest first, where they leave the least room."""
    by_room = defaultdict(list)
    for pattern in patterns:
        by_room[capacity - sum(pattern.lengths)].append(pattern)
    for length in range(len(counts) - 1, 0, -1):
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if by_room[r]), capacity)
            lengths, held = by_room[room].pop() if room < capacity else ((), left)
            times = min(room // length, left)
            used = min(held, left // times)
            if room < capacity and used < held:
                by_room[room].append(Pattern(lengths, held - used))
            by_room[room - times * length].append(Pattern(lengths + (length,) * times, used))
            left -= times * used
    return [p for held in by_room.values() for p in held]


def plan(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that hold ``counts[length]`` pieces of each length, using few sequences.

    The work and the number of patterns depend on the capacity, not on how many pieces there are.
    """
    counts = np.asarray(counts, np.int64)
    lengths = np.flatnonzero(counts)
    large = lengths[lengths >= max(2, LARGE * capacity)]
    patterns = []
    rest = counts.copy()
    if len(large):
        pieces = np.cumsum(counts[large])
        group = (pieces - counts[large]) * GROUPS // pieces[-1]  # a length is never split between groups
        members = [large[group == g] for g in np.unique(group)]
        runs = [_Runs(held, counts[held]) for held in members]
        sizes = np.array([held[-1] for held in members])
        demand = np.array([counts[held].sum() for held in members])
        rest[large] = 0
        left = demand.copy()
        for chosen, count in combinations(sizes, demand, capacity):
            used = chosen > 0
            count = min(count, int((left[used] // chosen[used]).min()))  # rounding errors must not take too many
            if not count:
                continue
            left -= count * chosen
            slots = [runs[g].take(count) for g in np.flatnonzero(chosen) for _ in range(chosen[g])]
            patterns += _side_by_side(slots)
        for length, count in (run for held in runs for run in held.runs):
            rest[length] += count
    return _fill(patterns, rest, capacity)


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=MARKER)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Ids of a text and the id that ends it; a null text is empty."""
    return np.array([*_encoding(path).encode(text or "", allowed_special="all"), END_ID], "<u4")


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Token pieces, numbered within this task for each length."""
    task = TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    names = ["doc_id", "piece", "start", "length", "ids", "task", "place"]
    for block in ta.text_blocks(batches):
        rows = []
        for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
            ids = token_ids(text, path)
            cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                length = stop - start
                rows.append((doc_id, piece, start, length, ids[start:stop].tobytes(), task, int(seen[length])))
                seen[length] += 1
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """For each length, which of its pieces go to which sequences and offset.

    Rows are the length, its first and last piece, the first piece's sequence, and the offset.
    """
    used = defaultdict(int)
    places = []
    sequence = 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + count - 1, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return places


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise documents and place them in sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; ``tokenizer_dir`` (by default the ``TOKENIZER_DIR`` of the environment)
    holds the vocabulary and must exist under the same path on every machine.  Each text is
    followed by an end id.  Longer documents are cut into full pieces, of which the first may be shorter.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``, its place there.
    A sequence has no gaps.  Null texts are empty and give one piece, the end id.  Rows without an id and
    repeated rows are packed like any others, other columns are ignored, and no rows give no pieces.
    """
    spark = documents.sparkSession
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    pieces = materialized(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _pieces(batches, path, capacity),
            "doc_id long, piece int, start long, length long, ids binary, task int, place long",
        ),
        "token-pieces",
    )
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("held"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in held.groupBy("length").agg(F.sum("held")).collect():  # at most one row per length
        counts[length] = count
    places = spark.createDataFrame(
        _places(plan(counts, capacity)),
        "planned_length long, first long, last long, first_sequence long, offset long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = materialized(  # stored, its size is known, and while it is small Spark leaves the ids where they are
        held.select("length", "task", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before")), "earlier-pieces"
    )
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    planned = (F.col("length") == F.col("planned_length")) & F.col("rank").between(F.col("first"), F.col("last"))
    return ranked.join(F.broadcast(places), planned).select(  # a few thousand rows, whatever the input's size
        "doc_id", "piece", "start", "length", "ids",
        (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
    )


def training_sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces joined into whole sequences: ``sequence_id`` and ``ids``."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a corpus folder's documents is packed, with a checksum of its ids."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
