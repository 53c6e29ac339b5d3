"""Corpus operators against brute force, exact round trips and held-out texts.

All texts, chat turns, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from varzea.llm import chat, char_tagger, decontamination, fingerprints, html_text, licenses, mixing, near_duplicates
from varzea.llm import personal_data, text_arrays, toxicity, url_filter

DOCUMENT = "doc_id long, text string, source string, spans string, n_words int"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: nulls, empty and long texts, exact and near copies, repeats, and columns named like results."""
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    rows = [
        (1, base, "a"), (2, base, "a"), (3, near, "b"), (4, prose(2, 300), None), (5, None, "a"), (6, "", "b"),
        (7, "Two words", "a"), (8, "two WORDS", "b"), (9, prose(3, 20_000), "c"), (10, " \n\t", "a"), (10, " \n\t", "a"),
        (None, prose(4, 50), "b"),
    ]
    return spark.createDataFrame([(*r, "x", -1) for r in rows], DOCUMENT)


def test_near_duplicates_match_definition(documents):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {i: got[i].component_id for i in range(1, 11)} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    assert (got[1].n_shingles, got[5].n_shingles, got[7].n_shingles, got[10].n_shingles) == (296, 0, 1, 0)
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, False, False, True]


def test_links_hold_exactly_at_the_threshold():
    universe = np.arange(1, 101, dtype=np.uint64)
    assert list(near_duplicates.linked_groups([universe, universe[:85], universe[:84]])) == [0, 0, 0]  # through the second
    assert list(near_duplicates.linked_groups([universe, universe[:84]])) == [0, 1]


def test_similarity_that_links_can_be_chosen(spark):
    words = prose(6, 300).split()
    changed = [f"new{i}" if i % 50 == 20 else w for i, w in enumerate(words)]  # 266 of 326 shingles are common: 81.6 %
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {1}
    assert {r.component_id for r in near_duplicates.near_duplicates(docs, 85).collect()} == {1, 2}


def test_one_copy_is_kept_of_rows_without_an_id(spark):
    base, other = prose(1, 300), prose(2, 300)
    near = base.replace(base.split()[150], "changed", 1)
    rows = {(2, near), (7, base), (None, base), (3, other), (None, prose(4, 300)), (5, None)}
    docs = spark.createDataFrame(sorted(rows, key=str), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows - {(7, base), (None, base)}, key=str)


def test_decontamination_matches_brute_force(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    words = texts[1].split()
    items = [(1, " ".join(words[40:55]).upper()), (2, "two; words"), (3, None), (4, "..."), (5, prose(99, 12)), (11, " ".join(words[50:60]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_passages(documents, bench).collect()}
    assert (got[1].n_hit, got[1].item_ids, got[1].n_words) == (20, [1, 11], 300)
    assert (got[7].n_hit, got[8].item_ids) == (2, [2])
    assert all(got[i].n_hit == 0 for i in (4, 5, 6, 9, 10))
    span = got[1].spans[0]
    assert texts[1][span.start : span.end] == " ".join(words[40:60])


def test_benchmark_items_without_an_id_are_found(spark, documents):
    words = documents.where("doc_id = 1").first().text.split()
    bench = spark.createDataFrame([(None, " ".join(words[40:55])), (8, " ".join(words[50:62]))], "item_id long, text string")
    got = decontamination.find_benchmark_passages(documents, bench).where("doc_id = 1").first()
    assert (got.n_hit, got.item_ids) == (22, [8])


def test_index_finds_every_occurrence():
    text = np.random.default_rng(0).integers(1, 4, 500)
    index = decontamination.FmIndex(text)
    patterns = np.array([[1, 2, 1], [3, 3, 3], [2, 1, 3], [9, 1, 1]])
    found = {(int(p), int(at)) for p, at in zip(*index.search(patterns))}
    assert found == {(p, i) for p, w in enumerate(patterns) for i in range(498) if (text[i : i + 3] == w).all()}


def test_benchmark_parts_add_up(spark, documents, monkeypatch):
    words = documents.where("doc_id = 1").first().text.split()
    bench = spark.createDataFrame([(i, " ".join(words[i : i + 12])) for i in (0, 5, 100)], "item_id long, text string").coalesce(1)
    whole = decontamination.find_benchmark_passages(documents, bench).orderBy("doc_id", "text").collect()
    monkeypatch.setattr(decontamination, "PASS_BYTES", 1)
    assert decontamination.find_benchmark_passages(documents, bench).orderBy("doc_id", "text").collect() == whole


def test_mix_meets_targets(spark):
    pick = random.Random(5)
    rows = [(i, prose(i, pick.randrange(1, 60)), pick.choice("aaaabc")) for i in range(600)] + [(600, None, "a"), (601, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(mixing.mix_sources(docs).collect()) for _ in range(2))
    assert first == again
    sources = dict((i, s) for i, _, s in rows)
    assert all(r.taken <= 2 * r.size for r in first)
    for source in "abc":
        own = [r for r in first if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    targets = {sources[r.doc_id]: r.target for r in first}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in first))


def test_chat_examples_read_back(spark):
    turns = [
        (1, 0, "user", "a <|end|> b <|| <|"), (1, 1, "assistant", "<|turn|>assistant<|text|>"), (1, 2, "user", None),
        (1, 3, "assistant", "last <"), (1, 4, "user", "left over"), (2, 0, "user", "no reply"), (None, None, None, "x"),
    ]
    examples = chat.prefix_targets(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.withColumn("turns", chat.read_turns(examples["formatted"])).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.loss_start is not None) for r in rows] == [
        (None, 0, False), (1, 1, True), (1, 3, True), (1, 4, False), (2, 0, False)
    ]
    assert [tuple(t) for t in rows[3].turns] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert rows[2].formatted[rows[2].loss_start : rows[2].loss_end] == "last <"


def test_url_rules_and_model(spark):
    urls = [
        ("https://www.Example.org/es/1?x", "example.org/es/", "block"), ("http://a.org/", "org/", "allow"),
        ("http://a.org", None, "allow"), ("http://x.com/de/1", "com/de/", "block"), ("http://notexample.org/es/", "org/", "allow"),
        ("http://www.cheap-pills.example.net/en/9", None, "block"), (None, None, "allow"), ("no scheme", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    labelled = spark.createDataFrame(url_filter.LABELLED_URLS, "url string, label int")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, labelled).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(len(urls))] == [u[1:] for u in urls]
    assert (got[0].host, got[0].path) == ("www.example.org", "/es/1")


def test_main_text_without_surroundings():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="cookie-notice">We use
    cookies, really.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>,   text.<br>Next line.<p>Second, longer paragraph. It
    goes on.</p><div class="ad">Buy!</div><script>var x = "</p>";</script></article><section id="comments"><p>Nice, thanks.</p>
    </section><aside>More</aside><form>Mail <input></form><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "A & B First bold, text. Next line. Second, longer paragraph. It goes on."
    assert html_text.main_text("") == "" == html_text.main_text("<nav>x</nav>")


def test_main_text_inside_forms_and_named_wrappers():
    story = "<h1>Title</h1><p>First, longer paragraph. It goes on.</p><p>Second, longer paragraph. It ends.</p>"
    wanted = "Title First, longer paragraph. It goes on. Second, longer paragraph. It ends."
    menu, thanks = "<nav><a>Home</a></nav>", "<p>Nice, thanks. Very good, and long.</p>" * 9
    for page in (
        f"<form id='aspnetForm'>{menu}<div>{story}</div><div class='sidebar'>More</div></form>",
        f"<div class='content-sidebar-wrap'><main>{story}</main><aside>More</aside></div>",
        f"{menu}<form><div class='has-sidebar'><article>{story}</article><div id='comments'>{thanks}</div></div></form>",
        f"<article>{story}</article><div class='related'><article>Other, shorter.</article></div>",
        f"<div>{story}</div><div id='comments'>{thanks}</div>",
        f"<main>{story}<div id='comments'><article class='comment'>{thanks}</article></div></main>",
    ):
        assert html_text.main_text(f"<html><body>{page}</body></html>") == wanted
    cards = "".join(f"<div class='post widget'><article><p>Story {i}, in short.</p></article></div>" for i in range(3))
    assert html_text.main_text(cards) == "Story 0, in short. Story 1, in short. Story 2, in short."


def test_personal_data_patterns_match_definition():
    text = "a@b@c.de x.y@z-1.co.uk. 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111 1111 1111 +1 (344) 555-6605 +12 " + "1" * 40
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    wanted = [
        (k, *m.span()) for k, p in kinds.items() for m in re.finditer(p, text) if k == "email" or personal_data.plausible(k, m[0])
    ]
    assert personal_data.pattern_spans(text) == wanted


def test_tagger_learns_labelled_spans():
    pick = random.Random(2)

    def sample() -> str:
        return f"{prose(pick.randrange(99), 5).replace('w', 'x')} ab{pick.randrange(99)}@mail.example.com then on"

    texts = [sample() for _ in range(150)]
    tagger = personal_data.fit_tagger(texts[:120], [personal_data.pattern_spans(t) for t in texts[:120]])
    found = personal_data.tagged_spans(tagger, texts[120:])
    right = sum(personal_data.pattern_spans(t)[0] in spans for t, spans in zip(texts[120:], found))
    assert right >= 27


def test_personal_data_in_forms_without_a_pattern(spark):
    # All addresses and numbers are made up for the test.
    pick = random.Random(8)

    def words(count: int) -> str:
        return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randrange(1, 10))) for _ in range(count))

    docs = spark.createDataFrame([(i, f"{words(60)} ab{i}@mail.example.com {words(9)}") for i in range(200)], "doc_id long, text string")
    forms = [
        "ana.reis @ mail.example.org", "andr\u00e9@example.com", "(212) 555-0147", "212-555-0147", "212.555.0147",
        "4111.1111.1111.1111", "5500/0000/0000/0004", "192[.]168[.]7[.]20", "10 . 0 . 12 . 7",
    ]
    plain = ["2024-01-15 10:45", "1,250,300.00", "978-3-16-148410-0"]
    held_out = [(i, f"{words(9)} is {form} and so on") for i, form in enumerate(forms + plain)]
    assert not any(personal_data.pattern_spans(text) for _, text in held_out)
    found = personal_data.find_personal_data(spark.createDataFrame(held_out, docs.schema), personal_data.learn_tagger(docs))
    got = {r.doc_id: [r.text[s.start : s.end] for s in r.spans] for r in found.collect()}
    assert sum(got[i] == [form] for i, form in enumerate(forms)) >= 8, got
    assert not any(got[len(forms) + i] for i in range(len(plain))), got


def test_tagger_slopes_match_differences():
    tagger = char_tagger.CharTagger(3)
    random_ = np.random.default_rng(4)
    seen, truth = random_.integers(1, 100, (2, 6)), random_.integers(0, 3, (2, 6))

    def loss() -> float:
        emit, _, _ = tagger._emissions(seen)
        move, total = tagger.weights["move"], 0.0
        for row in range(2):
            scores = [
                sum(emit[i, row, t] for i, t in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:]))
                for path in np.ndindex(*[3] * 6)
            ]
            own = sum(emit[i, row, t] for i, t in enumerate(truth[row])) + move[truth[row][:-1], truth[row][1:]].sum()
            total += np.log(np.exp(scores).sum()) - own
        return total / 2

    slopes = tagger.gradients(seen, truth)
    for name, at in (("emit", (3, 1)), ("move", (0, 2)), ("ahead_state", (2, 5)), ("back_in", (int(seen[0, 2]), 40))):
        value = tagger.weights[name][at]
        tagger.weights[name][at] = value + 1e-5
        up = loss()
        tagger.weights[name][at] = value - 1e-5
        down = loss()
        tagger.weights[name][at] = value
        assert slopes[name][at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_toxicity_learns_from_positive_and_unlabelled_text():
    pick = random.Random(3)

    def text(toxic: bool) -> str:
        words = prose(pick.randrange(10**6), 60).split()
        if toxic:
            words[pick.randrange(60)] = pick.choice(["nastyword", "vileword"])
        return " ".join(words)

    toxic = pa.array([text(True) for _ in range(200)], pa.large_string())
    unlabelled = pa.array([text(i % 10 == 0) for i in range(600)], pa.large_string())
    model = toxicity.fit(toxic, unlabelled, 0.1)
    held_out = pa.array([text(i < 50) for i in range(100)] + ["", None], pa.large_string())
    scores = toxicity.scores(model, held_out)
    assert (scores[:50] >= 0.5).mean() > 0.95 and (scores[50:] < 0.5).all()


def test_fingerprints_count_differing_pieces(documents):
    rows = fingerprints.compare_versions(documents).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == documents.count()
    assert got[1].fingerprint == got[2].fingerprint != got[3].fingerprint
    assert got[1].near_next == 1.0 and 0.9 < got[2].near_next < 1 and got[3].near_next == 0
    left, right = (fingerprints.pieces(pa.array([t])) for t in (prose(1, 4000), prose(1, 2000) + " " + prose(7, 2000)))
    a, b = set(left.digest.tolist()), set(right.digest.tolist())
    assert fingerprints.likeness(left, right)[0] == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)))


def test_licenses_need_the_exact_version():
    assert licenses.find_notice("Licensed under the Apache License, Version 2.0.")[0] == "Apache-2.0"
    assert licenses.find_notice("Licensed under the Apache License, Version 1.1.") is None
    assert licenses.find_notice("A driving licence is needed here.") is None


def test_licenses_in_wrapped_and_in_long_lines():
    for name, text in licenses.TEMPLATES:
        words = text.split()
        wrapped = "\n".join(" * " + " ".join(words[i : i + 4]) for i in range(0, len(words), 4))
        for page in (f"/*\n{wrapped}\n */\n{prose(1, 40)}", f"{prose(2, 5000)} {text}", f"{prose(3, 10)} {text} {prose(4, 700)}"):
            (notice,) = licenses.find_notices(page)
            assert notice.license == name and notice.share == 1
            assert page[notice.start : notice.end].split()[0] == words[0]
    two = licenses.find_notices("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.")
    assert [n.license for n in two] == ["CC-BY-4.0", "CC-BY-SA-4.0"]
    assert not licenses.find_notices(licenses.TEMPLATES[3][1].replace("GNU General", "GNU Lesser General"))


def test_words_do_not_cross_texts():
    data, offsets = text_arrays.utf8(pa.array(["ab", "", None, "cd é", "f"]))
    words = text_arrays.find_words(data, offsets, text_arrays.UNSPACED)
    assert [bytes(data[s:e]).decode() for s, e in zip(words.start, words.end)] == ["ab", "cd", "é", "f"]
    assert list(words.counts()) == [1, 0, 0, 2, 1]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == mixing.mix_sources(none).count() == 0
    assert fingerprints.compare_versions(none).count() == licenses.scan_licenses(none).count() == 0
    assert decontamination.find_benchmark_passages(documents, bench).where("n_hit > 0").count() == 0
