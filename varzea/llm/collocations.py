"""Word collocations of a corpus, counted in burstable tries.

Words are counted first, then phrases of two and of three words.  A phrase is no more frequent than
its parts, so each pass leaves out those with a rare part; a bitmap of fixed size tells
tasks which parts are frequent (it may let a rare one through, which the count then drops).

Each task counts its phrases in a trie over word ids.  The trie starts as a
single hash container; when that grows too large it bursts, and each next word that fills much of it
gets a trie of its own, so the trie is only deep below busy prefixes.  When a task holds too many phrases, whole subtrees
leave it as sorted runs of phrases with counts.  Spark merges the runs by prefix, the
first two words of a phrase, so that the phrases after one frequent word spread over tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varzea.llm import text_arrays as ta
from varzea.llm.tables import materialized, read_table

LONGEST = 3
MIN_COUNT, REPORTED = 10, 2000
#: Phrases in a container before it bursts, and in all tries of a task before subtrees leave it.
BURST, HELD = 20_000, 1_500_000
#: Bits of a word id; a phrase is three of them in a 64-bit integer, 0 where it has no word.
ID_BITS = 21
#: Words counted at a time.
STEP = 500_000
#: Parts in which a language's phrases are ranked before their best are ranked together.
RANKED_PARTS = 64
#: Bits of the bitmap of frequent phrases.
FILTER_BITS = 1 << 26

#: Bytes that end a piece of text: . , ; : ! ? and 0x0A-0x0D.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: Bytes of words: all but piece ends, space and tab.
WORD_BYTES = ~PIECE_ENDS
WORD_BYTES[[0x20, 0x09]] = False


class Trie:
    """Counts of phrases below one prefix: a hash container shared by most next words, and a trie for each busy one."""

    def __init__(self, depth: int = 0) -> None:
        self.depth = depth
        self.shared: Counter = Counter()
        self.limit = BURST
        self.below: dict[int, Trie] = {}

    def _next_word(self, phrases: np.ndarray) -> np.ndarray:
        return (phrases >> ID_BITS * (LONGEST - 1 - self.depth)) & ((1 << ID_BITS) - 1)

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> int:
        """Add counts of sorted, different phrases; returns how many phrases are new."""
        new = 0
        if self.below:
            words = self._next_word(phrases)
            rest = np.ones(len(words), bool)
            busy = np.array(sorted(self.below))
            for word, start, stop in zip(busy.tolist(), *(np.searchsorted(words, busy, side) for side in ("left", "right"))):
                if start < stop:
                    new += self.below[word].add(phrases[start:stop], counts[start:stop])
                    rest[start:stop] = False
            phrases, counts = phrases[rest], counts[rest]
        held = self.shared
        new -= len(held)
        for phrase, count in zip(phrases.tolist(), counts.tolist()):
            held[phrase] += count
        new += len(held)
        if len(held) > self.limit and self.depth < LONGEST - 1:
            self._burst()
        return new

    def _burst(self) -> None:
        """Give next words that fill much of the container a trie of their own."""
        phrases, counts = _sorted_run(self.shared)
        words, starts, sizes = np.unique(self._next_word(phrases), return_index=True, return_counts=True)
        for i in np.flatnonzero(sizes > BURST // 8):
            moved = slice(starts[i], starts[i] + sizes[i])
            self.below[int(words[i])] = child = Trie(self.depth + 1)
            child.add(phrases[moved], counts[moved])
            for phrase in phrases[moved].tolist():
                del self.shared[phrase]
        self.limit = max(BURST, 2 * len(self.shared))

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases in order, with their counts."""
        runs = [_sorted_run(self.shared), *(child.run() for child in self.below.values())]
        phrases, counts = (np.concatenate(part) for part in zip(*runs))
        order = np.argsort(phrases, kind="stable")  # merges the runs
        return phrases[order], counts[order]


def _sorted_run(held: Counter) -> tuple[np.ndarray, np.ndarray]:
    phrases = np.fromiter(held.keys(), np.int64, len(held))
    order = np.argsort(phrases)
    return phrases[order], np.fromiter(held.values(), np.int64, len(held))[order]


class Counts:
    """Phrase counts of one task: a trie per language over shared word ids."""

    def __init__(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.tries: dict[str, Trie] = {}
        self.held = 0

    def full(self, coming: int) -> bool:
        return self.held > HELD or len(self.ids) + coming >= 1 << ID_BITS

    def word_ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Ids (from 1) of the words at these byte spans."""
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        spans = zip(start[first].tolist(), end[first].tolist())
        return np.array([self.ids.setdefault(data[a:b].tobytes(), len(self.ids) + 1) for a, b in spans], np.int64)[place]

    def add(self, langs: np.ndarray, phrases: np.ndarray, names: list[str]) -> None:
        """Count phrases, each in the language at its place."""
        order = np.argsort(langs, kind="stable")
        phrases, langs = phrases[order], langs[order]
        starts = np.flatnonzero(np.diff(langs, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(langs)]):
            trie = self.tries.setdefault(names[langs[start]], Trie())
            self.held += trie.add(*np.unique(phrases[start:stop], return_counts=True))

    def runs(self) -> Iterator[pa.RecordBatch]:
        """Each language's phrases in order, as text."""
        words = pa.array([b"", *self.ids], pa.binary()).cast(pa.string())
        for name, trie in self.tries.items():
            phrases, counts = trie.run()
            for start in range(0, len(phrases), 100_000):
                part = phrases[start : start + 100_000]
                ids = [(part >> ID_BITS * i) & ((1 << ID_BITS) - 1) for i in range(LONGEST - 1, -1, -1)]
                texts = [words.take(pa.array(i)) for i in ids]
                prefix = pc.if_else(pa.array(ids[1] > 0), pc.binary_join_element_wise(texts[0], texts[1], " "), texts[0])
                phrase = pc.if_else(pa.array(ids[2] > 0), pc.binary_join_element_wise(prefix, texts[2], " "), prefix)
                lang = pa.array([name] * len(part), pa.string())
                size = pa.array(sum((i > 0).astype(np.int32) for i in ids))
                yield pa.RecordBatch.from_arrays(
                    [lang, prefix, phrase, size, pa.array(counts[start : start + 100_000])],
                    names=["lang", "prefix", "phrase", "words", "count"],
                )


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bit that stands for each ``size`` consecutive words."""
    return (ta.hash_runs(hashes, size) % np.uint64(FILTER_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], size: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count phrases of ``size`` words whose parts, one word shorter, are all ``frequent``."""
    counts = Counts()
    for block in ta.text_blocks(batches):
        data, offsets = ta.utf8(block.column("text"))
        data = ta.LOWER[data]
        words = ta.find_words(data, offsets, WORD_BYTES)
        rows = words.rows()
        spoken = block.column("lang").dictionary_encode()
        langs = spoken.indices.to_numpy(zero_copy_only=False)[rows]
        piece = np.cumsum(PIECE_ENDS[data])[words.start] + rows  # grows at each piece end and each text
        for begin in range(0, len(rows), STEP):
            part = slice(begin, begin + STEP + size - 1)  # phrases may end in the next step
            start, end = words.start[part], words.end[part]
            if len(start) < size:
                continue
            hashes = ta.hash_spans(data, start, end)
            found = piece[part][size - 1 :] == piece[part][: len(start) - size + 1]
            if frequent is not None:
                bits = _bits(hashes, size - 1)
                known = (frequent[bits >> 3] >> (bits & 7) & 1).astype(bool)
                found &= known[1:] & known[:-1]
            first = np.flatnonzero(found)
            if counts.full(STEP + LONGEST):
                yield from counts.runs()
                counts = Counts()
            used = np.zeros(len(start), bool)
            for i in range(size):
                used[first + i] = True
            ids = np.zeros(len(start), np.int64)
            ids[used] = counts.word_ids(data, start[used], end[used], hashes[used])
            phrases = sum(ids[first + i] << (LONGEST - 1 - i) * ID_BITS for i in range(size))
            counts.add(langs[part][first], phrases, spoken.dictionary.to_pylist())
    yield from counts.runs()


def phrase_counts(documents: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """How often each phrase of ``size`` words occurs per language: ``lang``, ``phrase``, ``words``, ``count``.

    Words are in lower case (A-Z), end at spaces and tabs, and phrases do not cross line breaks or any of ``.,;:!?``.
    A null language is ``und``; null and empty texts hold no words.  With ``frequent`` (see
    :func:`frequent_bits`), phrases with a rare part may be missing.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    sent = documents.sparkSession.sparkContext.broadcast(frequent)
    runs = texts.mapInArrow(
        lambda batches: _count(batches, size, sent.value), "lang string, prefix string, phrase string, words int, count long"
    )
    return (
        runs.repartition("lang", "prefix")
        .groupBy("lang", "prefix", "phrase", "words")
        .agg(F.sum("count").alias("count"))
        .drop("prefix")
    )


def _phrase_bits(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = ta.utf8(batch.column("phrase"))
        words = ta.find_words(data, offsets, WORD_BYTES)
        bits = _bits(ta.hash_spans(data, words.start, words.end), size)[::size]  # each text holds one phrase
        yield pa.RecordBatch.from_arrays([pa.array(bits + 1)], names=["bit"])  # Spark's bitmaps count from 1


def frequent_bits(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits, packed in bytes, with those of the given phrases set."""
    bits = phrases.select("phrase").mapInArrow(lambda batches: _phrase_bits(batches, size), "bit long")
    numbered = bits.select(F.bitmap_bucket_number("bit").alias("bucket"), F.bitmap_bit_position("bit").alias("position"))
    packed = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in numbered.groupBy("bucket").agg(F.bitmap_construct_agg("position")).collect():  # of fixed total size
        packed[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return packed


def _part(first: int, last: int) -> Column:
    """Words ``first`` to ``last`` (from 1) of a phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of two or three words per language whose words occur together most exclusively.

    Takes ``lang`` and ``text`` (see :func:`phrase_counts`).  A phrase seen ``a`` times, cut in two parts seen ``l`` and
    ``r`` times, scores ``floor(1000000 * a * a / (l * r))``; its lowest-scoring cut counts, of equal ones the first.
    Phrases seen fewer than ``min_count`` times are left out, as are those that occur at least half of the
    time inside one longer phrase that is seen often enough.

    Returns the first ``reported`` of each language by score, count and text: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``.  Repeated documents count each
    time, no text gives no rows, and other columns are ignored.  Counts may reach 10^15.
    """
    words = materialized(phrase_counts(documents, 1), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    often = found = words.where(F.col("count") >= min_count)
    for size in range(2, LONGEST + 1):
        longer = phrase_counts(documents, size, frequent_bits(found, size - 1))
        found = materialized(longer.where(F.col("count") >= min_count), "frequent-phrases")
        often = often.unionByName(found)
    phrases = often.where("words > 1").withColumnRenamed("count", "a")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("left", _part(1, F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.col("words")))
    # a part occurs at least as often as the whole, so it is among the frequent phrases
    left = often.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = often.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    exact = {c: f"CAST({c} AS DECIMAL(15, 0))" for c in "alr"}
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn(
        "score", F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    )
    weakest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.where(F.col("words") == LONGEST)
    inside = longer.select("lang", F.explode(F.array(_part(1, 2), _part(2, 3))).alias("phrase"), F.col("a").alias("within"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))  # the best of each part first, so that no task ranks a whole language
    return (
        weakest.join(inside, ["lang", "phrase"], "left")
        .where(F.col("within").isNull() | (100 * F.col("within") < 50 * F.col("a")))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
        .where(F.col("rank") <= reported)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= reported)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of all documents of a corpus folder."""
    return collocations(read_table(spark, folder, "documents"))
