"""Benchmark passages in training documents, found with an FM-index per shard of text.

Every shard (a block of documents) gets its own index over the stretches of words
that benchmark items use at all; a word no item has cannot be inside an occurrence.
Item windows are searched backwards through the ranks of a wavelet matrix, located by
walking to a sampled suffix position, and merged into the word spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm import text_arrays as ta
from varzea.llm.tables import read_table

WINDOW_WORDS = 10
#: Benchmark text searched in one pass; more items take more passes over the documents.
PASS_BYTES = 8 << 20
#: Every so many suffix positions one is stored.
SAMPLE = 8
BREAK, FIRST_WORD = 1, 2


class FmIndex:
    """Counts and locates word sequences in an array of word numbers of 1 and above."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        current = self.last
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (current >> bit) & 1
            ranks = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, ranks, len(current) - int(ranks[-1])))
            current = np.concatenate([current[ones == 0], current[ones == 1]])
        self.sampled = order % SAMPLE == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first row after the suffixes that start with ``symbol`` and continue as a row before ``row``."""
        low, high = np.zeros_like(row), row
        for bit, ranks, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + ranks[low], low - ranks[low])
            high = np.where(one, zeros + ranks[high], high - ranks[high])
        return self.before[symbol] + high - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and start position of every occurrence of equally long patterns."""
        found = np.flatnonzero((patterns < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.last))
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[found, column]
            low, high = self.step(symbol, low), self.step(symbol, high)
            some = low < high
            found, low, high = found[some], low[some], high[some]
        count = high - low
        rows = np.arange(int(count.sum())) + np.repeat(low - (np.cumsum(count) - count), count)
        return np.repeat(found, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        position = np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        steps = 0
        while len(open_):
            done = self.sampled[rows]
            position[open_[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            open_, rows = open_[~done], rows[~done]
            rows = self.step(self.last[rows], rows)
            steps += 1
        return position


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, width = text, 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-width] = rank[width:] + 1
        key = rank * (int(follow.max()) + 1) + follow
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if fresh[-1] == len(text) - 1:
            return order
        rank = np.empty_like(text)
        rank[order] = fresh
        width *= 2


class Passages(NamedTuple):
    """Distinct windows of benchmark items: per window length the windows, and the items of each."""

    vocabulary: np.ndarray
    windows: dict[int, np.ndarray]
    items: dict[int, list[np.ndarray]]


def passages(texts: list[str | None], item_ids: list[int | None]) -> Passages:
    """Windows of ten consecutive words; a shorter item is one window, an item without words none."""
    data, offsets = ta.utf8(pa.array(texts, pa.string()))
    data = ta.LOWER[data]
    words = ta.find_words(data, offsets, ta.ALPHANUMERIC)
    vocabulary, numbers = np.unique(ta.hash_spans(data, words.start, words.end), return_inverse=True)
    owners: dict[tuple[int, ...], set[int]] = {}
    for item, start, end in zip(item_ids, words.first[:-1], words.first[1:]):
        size = min(WINDOW_WORDS, end - start)
        for at in range(start, end - size + 1) if size else ():
            owners.setdefault(tuple(numbers[at : at + size] + FIRST_WORD), set()).update(() if item is None else (item,))
    windows, items = {}, {}
    for size in {len(w) for w in owners}:
        chosen = [w for w in owners if len(w) == size]
        windows[size] = np.array(chosen, np.int64)
        items[size] = [np.array(sorted(owners[w]), np.int64) for w in chosen]
    return Passages(vocabulary, windows, items)


def occurrences(data: np.ndarray, words: ta.Words, wanted: Passages) -> tuple[np.ndarray, set[tuple[int, int]]]:
    """Which words of a shard lie in a window's occurrence, and the (text, item) pairs that occur."""
    hit = np.zeros(len(words.start) + 1, np.int64)
    pairs: set[tuple[int, int]] = set()
    hashes = ta.hash_spans(data, words.start, words.end)
    number = np.searchsorted(wanted.vocabulary, hashes)
    number[number == len(wanted.vocabulary)] = 0
    known = np.zeros(len(hashes) + 1, bool)
    known[:-1] = wanted.vocabulary[number] == hashes if len(wanted.vocabulary) else False
    opens = known.copy()
    opens[1:] &= ~known[:-1]
    firsts = words.first[:-1]
    opens[firsts[known[firsts]]] = True
    starts = np.flatnonzero(opens)
    stretch = np.cumsum(opens)[:-1][known[:-1]] - 1
    lengths = np.bincount(stretch, minlength=len(starts))
    long = lengths >= min(wanted.windows, default=1)
    if not long.any():
        return hit[:-1] > 0, pairs
    place = np.flatnonzero(known)[long[stretch]]
    ends = np.cumsum(lengths[long])
    symbols = np.insert(number[place] + FIRST_WORD, ends, BREAK)
    word_at = np.insert(place, ends, -1)
    index = FmIndex(symbols)
    for size, patterns in wanted.windows.items():
        pattern, position = index.search(patterns)
        word = word_at[position]
        np.add.at(hit, word, 1)
        np.add.at(hit, word + size, -1)
        row = np.searchsorted(words.first, word, side="right") - 1
        for r, p in np.unique(np.stack([row, pattern], axis=1), axis=0):
            pairs.update((int(r), int(item)) for item in wanted.items[size][p])
    return np.cumsum(hit)[:-1] > 0, pairs


def _searcher(wanted: Passages):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.text_blocks(batches):
            raw, offsets = ta.utf8(block.column("text"))
            data = ta.LOWER[raw]
            words = ta.find_words(data, offsets, ta.ALPHANUMERIC)
            hit, pairs = occurrences(data, words, wanted)
            items: list[list[int]] = [[] for _ in range(block.num_rows)]
            for row, item in sorted(pairs):
                items[row].append(item)
            spans: list[list[dict]] = [[] for _ in range(block.num_rows)]
            edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
            edge_start, edge_end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            for start, end in zip(edge_start, edge_end):
                row = int(np.searchsorted(words.first, start, side="right")) - 1
                while start < end:  # hits of neighbouring texts touch
                    stop = min(end, words.first[row + 1])
                    if start < stop:
                        at = [int(words.start[start]), int(words.end[stop - 1])]
                        head = len(raw[offsets[row] : at[0]].tobytes().decode())
                        spans[row].append({"start": head, "end": head + len(raw[at[0] : at[1]].tobytes().decode())})
                    start, row = stop, row + 1
            counted = np.concatenate([[0], np.cumsum(hit)])
            yield pa.RecordBatch.from_arrays(
                [
                    *(block.column(c) for c in ("doc_id", "text")),
                    pa.array(words.counts(), pa.int64()),
                    pa.array(np.diff(counted[words.first]), pa.int64()),
                    pa.array(items, pa.list_(pa.int64())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "text", "n_words", "n_hit", "item_ids", "spans"],
            )

    return search


def _item_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark's windows, in parts of bounded text size."""
    texts: list[str | None] = []
    ids: list[int | None] = []
    held = 0
    for item in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        texts.append(item.text)
        ids.append(item.item_id)
        held += len(item.text or "")
        if held >= PASS_BYTES:
            yield passages(texts, ids)
            texts, ids, held = [], [], 0
    yield passages(texts, ids)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    Returns for each row ``doc_id``, ``text``, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``item_ids`` (distinct, ascending) and ``spans`` (code points to remove,
    end exclusive, merged).  Words are runs of letters, digits and non-ASCII characters,
    with A-Z lower-cased.

    Null and empty texts have no words and no hits, items without words are never found,
    those without an id count as hits but are not in ``item_ids``, an empty benchmark hits nothing, and repeated rows each get the same answer.
    Other columns are ignored.
    """
    found = None
    schema = "doc_id long, text string, n_words long, n_hit long, item_ids array<long>, spans array<struct<start:long,end:long>>"
    for wanted in _item_blocks(benchmark):
        source = documents.select(F.col("doc_id").cast("long"), "text") if found is None else found
        if found is None:
            found = source.mapInArrow(_searcher(wanted), schema)
        else:
            found = source.mapInArrow(_adding(wanted), schema)
    return found


def _adding(wanted: Passages):
    """A further pass: merge what this part of the benchmark hits with what earlier parts hit."""
    search = _searcher(wanted)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.text_blocks(batches):
            (now,) = search(iter([block.select(["doc_id", "text"])]))
            rows = []
            for old, new in zip(block.to_pylist(), now.to_pylist()):
                new["item_ids"] = sorted({*old["item_ids"], *new["item_ids"]})
                new["spans"] = merged(old["spans"] + new["spans"], new["text"] or "")
                new["n_hit"] = sum(count_words(new["text"][s["start"] : s["end"]]) for s in new["spans"])
                rows.append(new)
            yield pa.RecordBatch.from_pylist(rows, schema=now.schema)

    return add


def count_words(text: str) -> int:
    data, offsets = ta.utf8(pa.array([text]))
    return len(ta.find_words(ta.LOWER[data], offsets, ta.ALPHANUMERIC).start)


def merged(spans: list[dict], text: str) -> list[dict]:
    """Spans joined where they overlap or only separators lie between them."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and (span["start"] <= out[-1]["end"] or not count_words(text[out[-1]["end"] : span["start"]])):
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def without_spans(text: str, spans: str) -> Column:
    """The text column without its spans, which are in order and apart."""
    return F.expr(
        f"""concat(
            array_join(transform({spans}, (s, i) -> substring({text},
                int(if(i = 0, 0, {spans}[i - 1].end)) + 1,
                int(s.start - if(i = 0, 0, {spans}[i - 1].end)))), ''),
            substring({text}, int(coalesce(element_at({spans}, -1).end, 0)) + 1))"""
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of a corpus folder repeats benchmark items, and which.

    ``items_sha256`` digests the ids of the items found, sorted as strings and joined by commas.
    """
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    named = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(named, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
