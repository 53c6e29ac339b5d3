"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from varzea.llm import collocations as co

ROWS = "doc_id long, lang string, text string, count int, phrase string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_force(rows, min_count, reported):
    counts = {}
    for lang, text in rows:
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            held.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, held in counts.items():
        n = sum(c for phrase, c in held.items() if len(phrase) == 1)
        often = {p: c for p, c in held.items() if len(p) > 1 and c >= min_count}
        scored = []
        for phrase, a in often.items():
            if any(len(q) > len(phrase) and 100 * c >= 50 * a and phrase in (q[:2], q[1:]) for q, c in often.items()):
                continue
            cuts = [(held[phrase[:k]], held[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:reported], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def corpus(seed: int, texts: int):
    pick = random.Random(seed)
    vocabulary = [*"abcdefghij", "São", "ÉTÉ", "über", "x\x00y", "New", "York", "city"]
    rows = []
    for _ in range(texts):
        words = pick.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=pick.randrange(80))
        words = [w + " York" * (w == "New") for w in words]
        text = "".join(w + pick.choice([" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\x0b", "! "]) for w in words)
        rows.append((pick.choice(["en", "pt", None, "und", "pt"]), text))
    return [*rows, ("en", None), (None, ""), ("fr", " \t.,"), rows[0], rows[0], ("en", "new York " * 3000)]


def frame(spark, rows):
    return spark.createDataFrame([(i, *row, 1, "x") for i, row in enumerate(rows)], ROWS)


@pytest.mark.parametrize("burst, held, step", [(co.BURST, co.HELD, co.STEP), (5, 200, 7)])
def test_collocations_equal_brute_force(spark, monkeypatch, burst, held, step):
    rows = corpus(3, 300)
    runs = {"BURST": burst, "HELD": held, "STEP": step}

    def count(batches, size, frequent, original=co._count):
        for name, value in runs.items():  # set in the worker, which counts
            setattr(co, name, value)
        return original(batches, size, frequent)

    monkeypatch.setattr(co, "_count", count)
    got = sorted(map(tuple, co.collocations(frame(spark, rows), 10, 40).collect()))
    assert got == brute_force(rows, 10, 40)
    assert len(got) > 60


def test_large_counts_stay_exact(spark, monkeypatch):
    a, left, right = 999_999_999_999, 1_000_000_000_000, 1_000_000_000_007
    rows = [("en", "p", 1, left), ("en", "q", 1, right), ("en", "p q", 2, a)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, words int, count long")
    monkeypatch.setattr(co, "phrase_counts", lambda _, size, *__: counts.where(F.col("words") == size))
    (row,) = co.collocations(None).collect()
    assert row.score == 1_000_000 * a * a // (left * right)


def test_no_text_no_collocations(spark):
    assert co.collocations(frame(spark, [])).collect() == []
    assert co.collocations(frame(spark, [("en", None), (None, " ")])).collect() == []
