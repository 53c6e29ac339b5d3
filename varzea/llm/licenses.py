"""License notices in documents by conditional compression.

Words that repeat a license template compress better when the template is given to
zstandard as a raw dictionary.  Overlapping windows of words, which run across line
breaks, are compressed with each template and ranked by the bytes saved.  The exact differences in
wording confirm or reject the best; a confirmed notice takes its words from all others, so where
templates are nearly alike the one that saves most names the license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm import text_arrays as ta
from varzea.llm.tables import read_table

#: Wordings of license notices, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *(
        (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
            f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
            "your option) any later version.",
        )
        for name, kind, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    *(
        (
            name,
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
            "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
            "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
            f"materials provided with the distribution. {third}",
        )
        for name, third in (
            ("BSD-2-Clause", ""),
            (
                "BSD-3-Clause",
                "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                "products derived from this software without specific prior written permission.",
            ),
        )
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
)

#: Compression level: the higher ones also find short repeats.
LEVEL = 19
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: The share of a template's words that a notice must hold in order, all numbers among them.
MIN_WORDS = 0.85
#: Words that make a wording another license's, unless the template has them.
OTHER_LICENSES = frozenset(("lesser", "library", "affero"))


class Template(NamedTuple):
    license: str
    words: list[str]
    #: Long words of which every notice has at least one, as it cannot lack them all.
    marks: frozenset[str]
    compressor: zstandard.ZstdCompressor


class Notice(NamedTuple):
    license: str
    saved: int
    share: float
    start: int
    end: int
    n_words: int


@cache
def _templates() -> list[Template]:
    out = []
    for name, text in TEMPLATES:
        words, marks = [w.lower() for w in _WORD.findall(text)], set()
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if len(words) - sum(w in marks for w in words) < MIN_WORDS * len(words):
                break
            marks.add(word)
        given = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        out.append(Template(name, words, frozenset(marks), zstandard.ZstdCompressor(level=LEVEL, dict_data=given)))
    return out


@cache
def _plain() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL)


def savings(template: Template, words: list[str]) -> int:
    """Bytes that the template saves when the words are compressed."""
    data = " ".join(words).encode("utf-8", "replace")
    return len(_plain().compress(data)) - len(template.compressor.compress(data))


def wording(template: Template, words: list[str]) -> tuple[int, int, int] | None:
    """Where the words repeat the template, from the first word to the last, and how many of its words they have."""
    pairs = SequenceMatcher(None, template.words, words, autojunk=False).get_matching_blocks()[:-1]
    same = {i for at, _, size in pairs for i in range(at, at + size)}
    if len(same) < MIN_WORDS * len(template.words):
        return None
    if any(i not in same and any(c.isdigit() for c in word) for i, word in enumerate(template.words)):
        return None
    start, end = pairs[0].b, pairs[-1].b + pairs[-1].size
    return None if OTHER_LICENSES.intersection(words[start:end]).difference(template.words) else (start, end, len(same))


def find_notices(text: str) -> list[Notice]:
    """The license notices of a text in order, also where they are wrapped or inside a longer line.

    Each template is held against overlapping windows of twice its length.  Windows without any of its marks
    are passed over, as their wording could not be confirmed.
    """
    lowered = text.lower()
    templates = [t for t in _templates() if any(mark in lowered for mark in t.marks)]
    if not templates:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    words = [text[start:end].lower() for start, end in places]
    marks = frozenset().union(*(t.marks for t in templates))
    marked = [i for i, word in enumerate(words) if word in marks]
    ranked = []
    for template in templates:
        size, step = 2 * len(template.words), len(template.words) // 2
        at = (i for i in marked if words[i] in template.marks)
        for window in {w for i in at for w in range(max(0, (i - size) // step + 1), i // step + 1)}:
            first = window * step
            ranked.append((savings(template, words[first : first + size]), first, first + size, template))
    notices = []
    for saved, first, last, template in sorted(ranked, key=lambda r: (-r[0], r[1])):
        if saved <= 0 or not wording(template, words[first:last]):
            continue
        shift = len(template.words) // 2  # a neighbouring window may hold more of the notice
        near = [(max(0, first + by), wording(template, words[max(0, first + by) : last + by])) for by in (0, -shift, shift)]
        first, (start, end, _) = max((n for n in near if n[1]), key=lambda n: n[1][2])
        start, end = first + start, first + end
        notice = words[start:end]  # windows of different templates cut it differently, so all are ranked again on it alone
        for saved, _, template in sorted(((savings(t, notice), -i, t) for i, t in enumerate(templates)), reverse=True):
            if match := wording(template, notice):
                break
        share = match[2] / len(template.words)
        notices.append(Notice(template.license, saved, share, places[start][0], places[end - 1][1], match[2]))
        words[start:end] = [""] * (end - start)
    return sorted(notices, key=lambda n: (n.start, n.end))


def find_notice(text: str) -> tuple[str, int, float] | None:
    """The notice of a text that saves most: name, bytes saved and share of the wording."""
    best = max(find_notices(text), key=lambda n: n.saved, default=None)
    return best and best[:3]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("license", "start", "end", "saved", "share")
    kind = pa.struct(
        [("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved", pa.int64()), ("share", pa.float64())]
    )
    for block in ta.text_blocks(batches):
        notices = [
            [{name: getattr(notice, name) for name in names} for notice in find_notices(text or "")]
            for text in block.column("text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(notices, pa.list_(kind))], names=["doc_id", "notices"])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Find license notices in each document.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``licenses`` (distinct names,
    sorted), and ``notices`` with the name, the code points from its first word to its last, the bytes
    saved and the share of the template's words found.  Null and empty texts have none.  Repeated
    rows stay; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = rows.mapInArrow(
        _scan, "doc_id long, notices array<struct<license:string,start:long,end:long,saved:long,share:double>>"
    )
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents of a corpus folder."""
    return scan_licenses(read_table(spark, folder, "documents"))
