"""Personal data in documents: fixed patterns, and a tagger that finds further forms.

The tagger is a character-level bidirectional LSTM with CRF transitions.  It reads
overlapping windows around digits, at-signs and dots between letters, without one of which no
form it knows can be written, and each character takes its tag from the window that shows most
on both sides of it.  It learns from what the patterns find in a sample of texts, and from made-up
addresses and numbers in other forms, written into stretches of those texts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm import text_arrays as ta
from varzea.llm.char_tagger import PAD, CharTagger, symbols
from varzea.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window, of those that may hold its digits, and before its first digit.
WINDOW, STEP, MARGIN = 48, 24, 16
#: Documents with digits or at-signs that the tagger learns from at most, and windows of each.
FIT_DOCUMENTS, FIT_WINDOWS = 1500, 50
#: Stretches of text with made-up forms, characters of text on each side of them, and training steps.
FIT_FORMS, BESIDE, FIT_STEPS = 6000, 40, 1000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEED = re.compile(r"[0-9@]|(?<=[^\W\d_])\.(?=[^\W\d_])")
#: How much of the text each place of a window has on its shorter side.
_SIGHT = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]).astype(np.int8)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether the numbers in a span fit its kind."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "email":
        return re.fullmatch(r"[^@\s]+\s?(?:@|(?i:\(at\)|\[at\]))\s?[^@\s]+\.[^@\s]*[A-Za-z0-9]", text) is not None
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Addresses and numbers in their usual forms: per kind from the left, without overlaps."""
    spans, after, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > after and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            after = domain.end()
            spans.append(("email", start, after))
        at = text.find("@", max(at + 1, after))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return spans


def windows(text: str) -> list[int]:
    """Where overlapping windows start that cover every digit, at-sign and dot between letters with a margin.

    A dot may stand late in an address, so its window starts earlier.
    """
    starts: list[int] = []
    for seed in _SEED.finditer(text):
        dot = seed[0] == "."
        if not starts or seed.start() >= starts[-1] + (WINDOW - MARGIN // 2 if dot else STEP):
            starts.append(max(seed.start() - (2 * MARGIN if dot else MARGIN), 0))
    return starts


def _cut(numbers: np.ndarray, start: int) -> np.ndarray:
    part = numbers[start : start + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)), constant_values=PAD)


def _digits(pick: random.Random, *lengths: int) -> list[str]:
    return ["".join(pick.choices("0123456789", k=n)) for n in lengths]


def _made_up(pick: random.Random) -> tuple[str | None, str]:
    kind = pick.choice((*KINDS, None))
    if kind == "email":
        name, host = ("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randrange(2, 9))) for _ in range(2))
        name += pick.choice(("", f".{host[::-1]}", *_digits(pick, 2)))
        at = pick.choice((" @ ", " @", "@ ", pick.choice("áéíñöüß") + "@", " (at) ", "(at)", " [at] ", "[at]"))
        text = f"{name}{at}{host}.{pick.choice(('com', 'org', 'net', 'de', 'com.br', 'co.uk', 'example'))}"
        return kind, pick.choice((text, text, text.title(), text.upper()))
    if kind == "ip":
        return kind, pick.choice(("[.]", "(.)", " . ", ". ", "[dot]")).join(str(pick.randrange(256)) for _ in range(4))
    if kind == "card":
        (body,) = _digits(pick, 15)
        number = next(n for n in (f"{body}{i}" for i in range(10)) if luhn(n))
        return kind, pick.choice((".", "/", "  ", "_", " - ", "\u2013")).join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        area, first, last, land = _digits(pick, 3, 3, 4, 2)
        forms = (
            f"({area}) {first}-{last}", f"({area}){first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}",
            f"{area} {first} {last}", f"0{area}/{first}{last}", f"00{land} {area} {first}{last}", f"({land}) 9{first}{land}-{last}",
        )
        return kind, pick.choice(forms)
    year, month, day = pick.randrange(1900, 2100), pick.randrange(1, 13), pick.randrange(1, 29)
    hour, first, long = f"{pick.randrange(24):02}:{pick.randrange(60):02}", *_digits(pick, 3, pick.randrange(1, 20))
    forms = (
        f"{year}-{month:02}-{day:02}", f"{year}-{month:02}-{day:02} {hour}:{day:02}", f"{day:02}.{month:02}.{year}, {hour}",
        f"{day}/{month}/{year}", f"{year}-{year + day}", f"{day},{first},{first[::-1]}.00", f"{month}.{day}.{first}", long, long,
        f"978-{month % 10}-{day:02}-{first}{first[::-1]}-{day % 10}", f"{day} @ {month}.50", f"{pick.getrandbits(160):040x}",
    )
    return None, pick.choice(forms)


def further_forms(texts: list[str], count: int, seed: int = 5) -> tuple[list[str], list[list[Span]]]:
    """Stretches of the texts, each with a made-up address or number that no pattern finds, and their labelled spans.

    A fifth of them hold dates, amounts and other numbers instead, which are no personal data.
    """
    pick = random.Random(seed)
    stretches, spans = [], []
    while texts and len(stretches) < count:
        kind, form = _made_up(pick)
        if pattern_spans(form):
            continue
        text = pick.choice(texts)
        at = pick.randrange(len(text) + 1)
        before, after = text[max(at - BESIDE, 0) : at], text[at : at + BESIDE]
        before += pick.choice((" ", " ", "\n", ": ", " ("))
        after = pick.choice((" ", " ", "\n", ". ", ", ", ")")) + after
        own = [(kind, len(before), len(before) + len(form))] if kind else []
        beside = [(k, s + shift, e + shift) for part, shift in ((before, 0), (after, len(before + form))) for k, s, e in pattern_spans(part)]
        stretches.append(before + form + after)
        spans.append(beside + own)
    return stretches, spans


def fit_tagger(texts: list[str], spans: list[list[Span]]) -> CharTagger:
    """Train the tagger on texts and their labelled spans."""
    seen, truth = [], []
    for text, labelled in zip(texts, spans):
        tags = np.zeros(len(text), np.int64)
        for kind, start, end in labelled:
            tags[start:end] = KINDS.index(kind) + 1
        for start in windows(text)[:FIT_WINDOWS]:
            seen.append(_cut(symbols(text), start))
            truth.append(_cut(tags, start))
    tagger = CharTagger(len(KINDS) + 1)
    if seen:
        tagger.fit(np.stack(seen), np.stack(truth), FIT_STEPS)
    return tagger


def tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[Span]]:
    """Spans the tagger finds in each text, windows reconciled over the whole text."""
    places = [(i, start) for i, text in enumerate(texts) for start in windows(text)]
    numbers = {i: symbols(texts[i]) for i in {i for i, _ in places}}
    sights = {i: np.full(len(n) + WINDOW, -1, np.int8) for i, n in numbers.items()}
    chosen = {i: np.zeros(len(n) + WINDOW, np.int8) for i, n in numbers.items()}
    for begin in range(0, len(places), 1024):
        part = places[begin : begin + 1024]
        for (i, start), tags in zip(part, tagger.decode(np.stack([_cut(numbers[i], start) for i, start in part]))):
            window = slice(start, start + WINDOW)
            better = _SIGHT > sights[i][window]
            sights[i][window][better] = _SIGHT[better]
            chosen[i][window][better] = tags[better]
    out: list[list[Span]] = [[] for _ in texts]
    for i, tags in chosen.items():
        tags = tags[: len(numbers[i])]
        edges = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(tags)]
        out[i] = [(KINDS[tags[s] - 1], s, e) for s, e in zip(edges, edges[1:]) if e > s and tags[s]]
    return out


def _trimmed(text: str, span: Span) -> Span:
    kind, start, end = span
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return kind, start, end


def _finder(tagger: CharTagger):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
        for block in ta.text_blocks(batches):
            rows = [[] for _ in range(block.num_rows)]
            data, offsets = ta.utf8(block.column("text"))
            seeds = np.flatnonzero((data == 0x40) | (data == 0x2E) | ((data >= 0x30) & (data <= 0x39)))
            seeded = np.unique(np.searchsorted(offsets, seeds, side="right") - 1)
            texts = [block.column("text")[int(i)].as_py() for i in seeded]
            for i, text, extra in zip(seeded, texts, tagged_spans(tagger, texts)):
                base = pattern_spans(text)
                taken = np.zeros(len(text), bool)
                for _, start, end in base:
                    taken[start:end] = True
                more = []
                for span in (_trimmed(text, s) for s in extra):
                    if not taken[span[1] : span[2]].any() and plausible(span[0], text[span[1] : span[2]]):
                        more.append(span)
                every = [(*s, True) for s in base] + [(*s, False) for s in more]
                every.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows[i] = [dict(zip(("kind", "start", "end", "base"), s)) for s in every]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("text"), pa.array(rows, kind)], names=["doc_id", "text", "spans"])

    return find


def learn_tagger(documents: DataFrame) -> CharTagger:
    """Train the tagger on a bounded sample of documents, labelled by the fixed patterns, and on further forms."""
    ids = documents.where(F.col("text").rlike("[0-9@]")).select("doc_id").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    rows = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where("text is not null").select("text").distinct().orderBy("text")
    texts = [row.text for row in rows.toLocalIterator()]
    stretches, spans = further_forms(texts, FIT_FORMS)
    return fit_tagger(texts + stretches, [pattern_spans(text) for text in texts] + spans)


def find_personal_data(documents: DataFrame, tagger: CharTagger) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers.

    Takes ``doc_id`` and ``text`` and returns both with ``spans``: kind, code points (end
    exclusive) and whether a fixed pattern found it, ordered by kind and start.  The tagger
    only adds spans that touch none of the patterns' and whose numbers fit their kind.

    Null and empty texts have no spans.  Repeated rows stay; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        _finder(tagger), "doc_id long, text string, spans array<struct<kind:string,start:long,end:long,base:boolean>>"
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a corpus folder: counts per kind and all spans."""
    documents = read_table(spark, folder, "documents")
    found = find_personal_data(documents, learn_tagger(documents)).withColumn("base", F.filter("spans", lambda s: s["base"]))
    counts = [(F.size("base") - F.size(F.array_remove("base.kind", k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
