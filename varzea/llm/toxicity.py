"""Toxicity scores from confirmed toxic examples and unlabelled text.

The classifier is trained by non-negative positive-unlabelled learning: unlabelled
text stands for clean text once the share of toxic text expected in it (the class
prior) is taken out of its risk, and that corrected risk is kept from going below zero.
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

FEATURES = 1 << 18
#: Words are also known by their first so many bytes, so that other endings of a word count.
PREFIXES = (4, 5, 6)
#: Documents that the classifier is fitted on at most, toxic and unlabelled.
FIT_TOXIC, FIT_UNLABELLED = 3000, 6000
STEPS, RATE, DECAY = 1000, 0.3, 1e-5
#: A feature takes part if at least this share of the texts that have it is expected to be
#: toxic, and toxic texts have it more often than others by so many standard errors, which
#: chance reaches for less than one of all features.
TOXIC_SHARE, SIGNIFICANCE = 0.5, 5.0


class Model(NamedTuple):
    """Weights of hashed features."""

    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: all feature numbers, and where each text's begin.

    Words are letters and digits with A-Z lower-cased; each gives itself and its beginnings.
    """
    data, offsets = ta.utf8(texts)
    data = ta.LOWER[data]
    words = ta.find_words(data, offsets, ta.ALPHANUMERIC)
    lengths = words.end - words.start
    kinds = [ta.hash_spans(data, words.start, words.end)]
    for size in PREFIXES:
        kinds.append(ta.mix(ta.hash_spans(data, words.start, np.minimum(words.end, words.start + size)) + np.uint64(size)))
        kinds[-1][lengths < size] = kinds[0][lengths < size]
    slots = np.stack(kinds, axis=1) % np.uint64(FEATURES)
    rows = words.rows()
    keys = np.unique((rows[:, None] * FEATURES + slots.astype(np.int64)).ravel())
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability of each text to be toxic."""
    slots, first = features(texts)
    return 1 / (1 + np.exp(-np.clip(_sums(model.weights[slots], first) + model.bias, -30, 30)))


def _all_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``features``, some texts at a time."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [features(block.column("text")) for block in ta.text_blocks(iter([batch]))]
    sizes = [np.diff(first) for _, first in parts]
    slots = [part.astype(np.int32) for part, _ in parts]
    return (np.concatenate(slots), np.concatenate([[0], *sizes]).cumsum()) if parts else features(texts)


def telling_features(toxic: tuple, unlabelled: tuple, prior: float) -> np.ndarray:
    """Whether a text with the feature is probably toxic, going by how often both sets have it."""
    counts = [np.bincount(slots, minlength=FEATURES) for slots, _ in (toxic, unlabelled)]
    texts = [len(first) - 1 for _, first in (toxic, unlabelled)]
    share = [count / total for count, total in zip(counts, texts)]
    pooled = (counts[0] + counts[1] + 1) / (sum(texts) + 2)
    error = np.sqrt(pooled * (1 - pooled) * (1 / texts[0] + 1 / texts[1]))
    return (prior * share[0] > TOXIC_SHARE * share[1]) & (share[0] - share[1] > SIGNIFICANCE * error)


def _only(held: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted features alone, numbered anew."""
    slots, first = held
    keep = wanted[slots]
    return (np.cumsum(wanted) - 1)[slots[keep]], np.concatenate([[0], np.cumsum(keep)])[first]


def fit(toxic: pa.Array, unlabelled: pa.Array, prior: float) -> Model:
    """Fit on toxic and unlabelled texts; ``prior`` is the toxic share of the latter.

    Minimises prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic)) with the
    sigmoid loss, which no single text can dominate; where the bracket is negative, its
    gradient is reversed.
    """
    sets = [_all_features(toxic), _all_features(unlabelled)]
    if not len(toxic) or not len(unlabelled):
        return Model(np.zeros(FEATURES), -1.0)
    telling = telling_features(*sets, prior)
    sets = [_only(held, telling) for held in sets]
    count = int(telling.sum())
    weights, bias = np.zeros(count), -1.0
    speed, bias_speed = np.full(count, 1e-8), 1e-8

    def chance(held: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        slots, first = held
        return 1 / (1 + np.exp(-np.clip(_sums(weights[slots], first) + bias, -30, 30)))

    for _ in range(STEPS):
        found = [chance(held) for held in sets]
        turns = [p * (1 - p) for p in found]
        if found[1].mean() - prior * found[0].mean() >= 0:
            slopes = -2 * prior * turns[0], turns[1]
        else:
            slopes = prior * turns[0], -turns[1]
        gradient, bias_gradient = np.zeros(count), 0.0
        for (slots, first), slope in zip(sets, slopes):
            slope = slope / len(slope)
            gradient += np.bincount(slots, np.repeat(slope, np.diff(first)), count)
            bias_gradient += slope.sum()
        gradient += DECAY * weights
        speed += gradient**2
        bias_speed += bias_gradient**2
        weights -= RATE * gradient / np.sqrt(speed)
        bias -= RATE * bias_gradient / np.sqrt(bias_speed)
    every = np.zeros(FEATURES)
    every[telling] = weights
    return Model(every, bias)


def _scorer(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(scores(model, block.column("text")))], names=["doc_id", "score"]
            )

    return score


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Score each document: ``doc_id`` and ``score``, from 0 to 1.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts get the
    score of a text without features, and equal texts get equal scores.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_scorer(model), "doc_id long, score double")


def held_out(doc_id: str) -> Column:
    """A fifth of the documents, by id, from which no label is ever learned."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on a bounded sample of documents (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``toxic``) names the confirmed toxic ones; all other documents are
    unlabelled text, and the labelled share of toxic rows is the class prior.  Held-out
    documents, null ids and null labels are left out.  Without toxic examples every text
    gets the same low score.
    """
    known = labels.where(~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    texts = documents.where(~held_out("doc_id") & F.col("doc_id").isNotNull()).select("doc_id", "text")

    def chosen(rows: DataFrame, most: int) -> pa.Array:
        """Ids are sampled first, so that only chosen texts are gathered; copies count once."""
        ids = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        table = texts.join(F.broadcast(ids), "doc_id").select("text").distinct().orderBy("text").toArrow()
        return table.column("text").cast(pa.large_string()).combine_chunks()

    return fit(chosen(known.where("toxic = 1"), FIT_TOXIC), chosen(texts, FIT_UNLABELLED), prior)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a corpus folder, learned from its labels."""
    documents = read_table(spark, folder, "documents")
    model = learn_toxicity(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
