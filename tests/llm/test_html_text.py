"""Main text of pages whose parts have no telling names, and of broken pages."""

from __future__ import annotations

import time

import numpy as np
import pytest

from varzea.llm import html_text

FIRST, SECOND = "First text, long enough. Really.", "Second text, long enough too. Yes."
LINKS = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a>Contact us</a></li></ul>"
PAGES = [
    (f"<div class=top1>{LINKS}</div><div><p>{FIRST}</p></div>{LINKS}<div><p>{SECOND}</p></div>", f"{FIRST} {SECOND}"),
    (f"<article><h1>Title</h1><p>{FIRST}</p>{LINKS}<p>Short.</p></article><div>Buy now</div>", f"Title {FIRST} Short."),
    (f"<div>12 May</div><h2>Title</h2><div><p>{FIRST}</p><p>{SECOND}</p></div><div>(c) us</div>", f"Title {FIRST} {SECOND}"),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_path_ratios_choose_the_text(monkeypatch, page, text):
    assert html_text.main_text(page) == text
    monkeypatch.setattr(html_text, "path_scores", lambda blocks: (np.ones(len(blocks)), np.zeros(len(blocks))))
    assert html_text.main_text(page) != text


def test_broken_markup_is_no_text():
    assert html_text.main_text('<p title="a>Hello there</p>') == "Hello there"
    assert html_text.main_text("<p>1 < 2, yes.</p") == "1 < 2, yes."


@pytest.mark.parametrize("page", [
    "<div>" * 100_000 + "<header>x</header>Hello there, you.",
    "<font>" * 100_000 + "Hello there, you.",
    "<p>Hello there, you." + "<font>" * 30_000 + "</b><hr></i>" * 30_000,
])
def test_deeply_nested_pages_take_seconds(page):
    start = time.monotonic()
    assert html_text.main_text(page) == "Hello there, you."
    assert time.monotonic() - start < 20


def test_every_row_of_a_table_gives_one(spark):
    rows = [(1, "u", PAGES[0][0], "x"), (1, "u", PAGES[0][0], "x"), (None, None, None, "x"), (2, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, html_text.extract_main_text(pages).collect()), key=str)
    text = PAGES[0][1]
    assert got == sorted([(1, "u", text, len(text))] * 2 + [(None, None, "", 0), (2, "v", "", 0)], key=str)
    assert html_text.extract_main_text(pages.limit(0)).collect() == []
