"""Main text of web pages by tag-path ratios.

Blocks of text that share a path of tags from the root are aggregated: how much text and how much
punctuation a block of that path carries on average, and how much of it is links.  The ratios
are smoothed along the page and fused into a score, in which paths through menus, adverts and other named
parts count for nothing.  Blocks of paths above a threshold are the main text, with the
headings and short blocks that stand among them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>|\Z)|[^>]*)(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that never hold main text.
EXCLUDED = frozenset(
    "head script style title noscript template svg math iframe object canvas nav header footer aside button "
    "select textarea menu dialog label".split()
)
#: Elements that hold no main text unless they wrap the body of the page.
FORMS = frozenset(("form", "fieldset"))
#: Words of class, id or role names that mark parts around the main text, unless they wrap the body of the page.
EXCLUDED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside widget cookie cookies consent notice notices alert popup modal newsletter "
    "subscribe signup comment comments reply replies disqus respond related recommended share sharing social toolbar "
    "contentinfo complementary search login".split()
)
#: Names of readers' comments, which can be longer than the text they are about.
DISCUSSION = frozenset("comment comments reply replies disqus respond".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr br".split()
)
#: An opening tag of the first kind ends an open element of the second.
CLOSES = {
    **dict.fromkeys(("li",), ("li",)),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th", "p")),
    "tr": ("tr", "td", "th", "p"),
    "option": ("option",),
    **dict.fromkeys(
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
        "table ul".split(),
        ("p",),
    ),
}
#: Elements beyond which an opening tag ends nothing.
SCOPES = frozenset("html body article section main div aside nav header footer form table ul ol dl blockquote".split())
#: A bit for each tag that an opening tag can end.
ENDED = {tag: 1 << i for i, tag in enumerate(sorted({t for tags in CLOSES.values() for t in tags}))}
ENDS = {tag: sum(ENDED[t] for t in tags) for tag, tags in CLOSES.items()}
#: Elements whose blocks belong together on pages without an article or main element.
HOLDERS = frozenset("html body section div td form fieldset blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SMOOTHING = np.array([0.25, 0.5, 0.25])
#: What text outside article and main elements counts on pages that have them, and the share of links that rules a path out.
OUTSIDE, LINKS = 0.25, 0.5


class _Element:
    __slots__ = ("tag", "parent", "box", "path", "open", "link", "holder", "never", "doubtful", "discussion", "excluded", "body")

    def __init__(self, tag: str, names: str, parent: _Element | None, paths: dict[tuple[int, str], int]):
        self.tag, self.parent = tag, parent
        #: The nearest element that is no inline one, and the number of its path of such tags.
        self.box = parent.box if parent and tag in INLINE else self
        self.path = paths.setdefault((parent.path if parent else -1, tag), len(paths)) if self.box is self else parent.path
        #: Elements open since the last scope that an opening tag can end.
        self.open = (parent.open if parent and tag not in SCOPES else 0) | ENDED.get(tag, 0)
        self.link = bool(parent and parent.link or tag == "a")
        words = EXCLUDED_NAMES.intersection(re.split(r"[^a-z]+", names.lower())) if names else ()
        within = parent.body if parent else None
        self.never = bool(parent and parent.never or (tag in EXCLUDED and not (tag == "header" and within)))
        self.doubtful = tag in FORMS or bool(words and tag not in ("html", "body", "article", "main"))
        self.discussion = bool(words and DISCUSSION.intersection(names.lower().split()))
        self.excluded = bool(self.never or self.doubtful or parent and parent.excluded)
        #: The outermost article or main element around this one.
        self.body = self if within is None and tag in ("article", "main") and not words and not self.never else within
        #: The element whose blocks belong together with this one's.
        self.holder = self.body or (self if parent is None or tag in HOLDERS else parent.holder)


class _Node:
    __slots__ = ("element", "block", "text")

    def __init__(self, element: _Element, block: int, text: str):
        self.element, self.block, self.text = element, block, text


def _free_wrappers(elements: list[_Element], nodes: list[_Node]) -> None:
    """Take back the exclusion of forms and named elements that wrap the body of the page.

    The body is the text of article and main elements, or all text of a page without them.
    An element wraps it if it holds more than half of it, or some of it where none stands
    outside such elements.
    """
    bodies = any(n.element.body for n in nodes)
    outside, total = False, 0
    held = dict.fromkeys(elements, 0)
    for node in nodes:
        size = len(node.text.strip())
        element = node.element.body.parent if node.element.body else None if bodies else node.element
        if not size or element is None:
            continue
        total += size
        outside |= bodies and not element.excluded
        if not element.never:
            held[element] += size
    for element in reversed(elements):  # children come after their parents
        size = held[element]
        if element.parent is not None:
            held[element.parent] += size
        if element.doubtful and size and (2 * size > total or (bodies and not outside)):
            element.doubtful = not bodies and element.discussion
    for element in elements:
        element.excluded = element.never or element.doubtful or (element.parent is not None and element.parent.excluded)


def text_nodes(html: str) -> list[_Node]:
    """Text of a page with its element and block, also where tags are left open."""
    paths: dict[tuple[int, str], int] = {}
    top = _Element("#", "", None, paths)
    stack, nodes, block, at = [top], [], 0, 0
    elements, held_open = [top], Counter()

    def end(depth: int) -> None:
        held_open.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    while at < len(html):
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            nodes.append(_Node(stack[-1], block, unescape(text)))
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            nodes.append(_Node(stack[-1], block, " "))
        elif tag not in INLINE:
            block += 1
        if found["close"]:
            if held_open[tag] > 0:
                end(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        if stack[-1].open & ENDS.get(tag, 0):
            end(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag in CLOSES[tag]))
        if tag in VOID or found["rest"].endswith("/"):
            continue
        names = " ".join("".join(m) for m in _NAMES.findall(found["rest"]))
        element = _Element(tag, names, stack[-1], paths)
        elements.append(element)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = close.end() if close else len(html)
        else:
            stack.append(element)
            held_open[tag] += 1
    if any(e.doubtful for e in elements):
        _free_wrappers(elements, nodes)
    return nodes


class _Block:
    """Text that stands together, of one path; parts that are ruled out by name have paths of their own."""

    __slots__ = ("path", "element", "text", "links")

    def __init__(self, nodes: list[_Node]):
        self.element = nodes[0].element
        self.path = 2 * self.element.path + self.element.excluded
        self.text = " ".join("".join(n.text for n in nodes).split())
        self.links = sum(len(n.text.strip()) for n in nodes if n.element.link)


def path_scores(blocks: list[_Block]) -> tuple[np.ndarray, np.ndarray]:
    """The score of each block's path, from its average text and punctuation, and its share of links."""
    _, index = np.unique([b.path for b in blocks], return_inverse=True)
    count = np.bincount(index)
    ratios = []
    for measure in (lambda b: len(b.text), lambda b: len(_PUNCTUATION.findall(b.text))):
        mean = np.bincount(index, [measure(b) for b in blocks]) / count
        along = np.convolve(np.pad(mean[index], 1, mode="edge"), SMOOTHING, "valid")
        ratios.append(np.bincount(index, along) / count)
    links = np.bincount(index, [b.links for b in blocks]) / np.bincount(index, [len(b.text) for b in blocks])
    return (ratios[0] * (1 + ratios[1]) * np.maximum(1 - links, 0))[index], links[index]


def content(blocks: list[_Block]) -> np.ndarray:
    """Which blocks are main text.

    A path is, if it scores well above the page's average.  So are the other blocks of the element that
    such a path fills, and headings right before them, unless they are mostly links.
    """
    scores, links = path_scores(blocks)
    bodies = any(b.element.body and not b.element.excluded for b in blocks)
    scores = scores * [0 if b.element.excluded else OUTSIDE if bodies and not b.element.body else 1 for b in blocks]
    chosen = (scores > 0) & (scores >= min(scores.mean(), 0.5 * scores.max()))
    filled = {b.element.holder for b, held in zip(blocks, chosen) if held}
    open_ = (links < LINKS) & (scores > 0)
    chosen |= open_ & [b.element.holder in filled for b in blocks]
    for i in range(len(blocks) - 2, -1, -1):
        chosen[i] |= open_[i] and chosen[i + 1] and blocks[i].element.box.tag in HEADINGS
    return chosen


def main_text(html: str) -> str:
    """The main text of a page: blocks in order, white space inside them single, joined by a space."""
    held: dict[tuple[int, bool], list[_Node]] = {}
    for node in text_nodes(html):
        held.setdefault((node.block, node.element.excluded), []).append(node)
    blocks = [b for b in map(_Block, held.values()) if b.text]
    return " ".join(b.text for b, chosen in zip(blocks, content(blocks)) if chosen) if blocks else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [main_text(html or "") for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page.

    Takes ``page_id``, ``url`` and ``html`` and returns ``page_id``, ``url``, ``text`` and
    ``n_chars`` (code points).  Null and empty pages, and pages without main text, give an
    empty text.  Repeated rows stay; other columns are ignored.
    """
    return (
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
        .mapInArrow(_extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages of a corpus folder."""
    return extract_main_text(read_table(spark, folder, "pages"))
