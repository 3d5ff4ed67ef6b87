"""Main text of web pages by wrapper induction.

Pages of a host share a template. Each page's tree of blocks is aligned with that of one page
of the same host by simple tree matching, so that blocks in the same place share a slot. A slot
that holds the same text on most pages is template; varying slots are content. Menus, adverts
and the like, which vary too, are told by their element, role or class.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed, sized

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES}|[^>]*)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in ("script", "style", "template", "svg", "noscript", "iframe", "textarea", "title")}

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
# An opening element ends an open one of these kinds, up to the given container.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
CONTENT = frozenset({"article", "main"})
ASIDE = frozenset("aside button dialog footer head menu nav search select".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
ASIDE_CLASS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|pagination|popup|promo\w*|related(?!-(?:works?|research|literature|concepts))|replies|reply|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)(?![a-z])",
    re.I,
)
# Readers' comments, which may be longer than the page's own text.
REPLY_CLASS = re.compile(r"(?<![a-z])(?:comments?|disqus|replies|reply|respond)(?![a-z])", re.I)
# A paragraph of so many words is text even if all of it is a link.
SENTENCE_WORDS = 10
# How many elements around one another may prove to enclose the page.
MAX_WRAPPERS = 8
# Deeper elements count as children of this depth, which bounds the recursion.
MAX_DEPTH = 60


@dataclass
class Page:
    """Blocks of text in page order, and the tree of the elements that may hold content."""

    title: str = ""
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    # (tree node, text, share of linked characters, marks around its article or None outside of one)
    blocks: list[tuple[int, str, float, int | None]] = field(default_factory=list)

    @property
    def tree(self) -> tuple[tuple[str, ...], tuple[int, ...]]:
        return tuple(self.names), tuple(self.parents)


def parse(html: str | None) -> Page:
    """Read a page leniently, as browsers do. A null page has no blocks.

    A form or layout class may enclose the whole page. So one that hides over half of the text
    of a page without an article does not count, unless it is for readers' comments.
    """
    wrappers: set[int] = set()
    while True:
        page, hidden = _parse(html or "", frozenset(wrappers))
        shown = sum(len(text) for _, text, *_ in page.blocks)
        largest, size = max(hidden.items(), key=lambda h: h[1], default=(0, 0))
        if any(article is not None for *_, article in page.blocks) or 2 * size <= shown + hidden.total() or len(wrappers) == MAX_WRAPPERS:
            return page
        wrappers.add(largest)


def _parse(html: str, wrappers: frozenset[int]) -> tuple[Page, Counter[int]]:
    """The page, and the characters that each outermost marked element hides, by its position.
    Marks of the elements at the positions ``wrappers`` do not count."""
    page, hidden = Page(), Counter()
    # Open block elements: (name, tree node, depth, set aside for good, marks by class or form
    # since the last article began, marks around that article or None, outermost mark that may
    # enclose a page).
    stack = [("", 0, 0, False, 0, None, None)]
    text: list[str] = []
    linked = in_link = at = 0

    def flush() -> None:
        nonlocal linked
        _, node, _, aside, marks, article, wrapper = stack[-1]
        if marks and wrapper is not None and not aside:
            hidden[wrapper] += len("".join(text).strip()) - linked
        elif text and not aside and not marks:
            joined = "".join(text)
            words = " ".join((unescape(joined) if "&" in joined else joined).split())
            if words:
                page.blocks.append((node, words, linked / len(joined), article))
        text.clear()
        linked = 0

    while (m := _MARKUP.search(html, at)) is not None:
        if m.start() > at:
            text.append(html[at : m.start()])
            linked += (m.start() - at) * bool(in_link)
        at = m.end()
        if m[2] is None:
            continue
        name, closing = m[2].lower(), bool(m[1])
        if name in _RAW and not closing:
            end = _RAW[name].search(html, at)
            if name == "title":
                page.title = page.title or html[at : end.start() if end else len(html)]
            at = end.end() if end else len(html)
        elif name == "a":
            in_link = 0 if closing else 1
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            flush()
            if closing:
                _close(stack, name)
            else:
                _open(page, stack, name, m[3], m.start(), wrappers)
            in_link = 0
    text.append(html[at:])
    flush()
    return page, hidden


def _close(stack: list, name: str) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] == name:
            del stack[i:]
            return


def _open(page: Page, stack: list, name: str, attributes: str, position: int, wrappers: frozenset[int]) -> None:
    if stack[-1][0] == "p":
        stack.pop()
    if name == "hr":
        return
    if name in _ENDS:
        ended, container = _ENDS[name]
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ended:
                del stack[i:]
                break
            if stack[i][0] in container:
                break
    _, parent, depth, aside, marks, article, wrapper = stack[-1]
    values = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
    role = values.get("role", "").lower()
    named = f"{values.get('class', '')} {values.get('id', '')}".replace("_", "-")
    begins = name in CONTENT or role in CONTENT or values.get("itemprop") == "articleBody"
    whole_page = name in ("html", "body")
    by_class = not whole_page and named != " " and ASIDE_CLASS.search(named)
    marked = bool(name == "form" or role == "form" or by_class) and position not in wrappers
    aside = aside or name in ASIDE or role in ASIDE_ROLES or (name == "header" and article is None and not begins)
    if begins and not any(opened == "article" for opened, *_ in stack):
        # Layout classes and forms may enclose the whole page, and classes of an article may name
        # its topic. So they do not hide an article, but one with fewer of them goes first. Marks
        # inside an article do hide: replies to it may be articles as well.
        marks, article, marked = 0, marks + (article or 0) + marked, False
    if marked and not marks:
        wrapper = None if REPLY_CLASS.search(named) else position
    marks += marked
    if not aside and not marks:
        page.names.append(name)
        page.parents.append(parent)
        if depth < MAX_DEPTH:
            parent, depth = len(page.names) - 1, depth + 1
    stack.append((name, parent, depth, aside, marks, article, wrapper))


@lru_cache(maxsize=20_000)
def align(tree: tuple, reference: tuple) -> tuple[int, ...]:
    """For each node of ``tree`` the node of ``reference`` that takes the same place, or -1.

    Simple tree matching: equal roots match, and the children of matched nodes are paired in
    order so that most nodes match.
    """
    children = []
    for _, parents in (tree, reference):
        below: list[list[int]] = [[] for _ in parents]
        for node, parent in enumerate(parents[1:], 1):
            below[parent].append(node)
        children.append(below)
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def matched(a: int, b: int) -> int:
        if tree[0][a] != reference[0][b]:
            return 0
        left, right = children[0][a], children[1][b]
        if not left or not right:
            return 1
        table = [[0] * (len(right) + 1)]
        for i in left:
            above, row, best = table[-1], [0], 0
            for n, j in enumerate(right):
                best = max(best, above[n + 1], above[n] + matched(i, j))
                row.append(best)
            table.append(row)
        tables[a, b] = table
        return 1 + table[-1][-1]

    places = [-1] * len(tree[0])
    matched(0, 0)
    pairs = [(0, 0)]
    while pairs:
        a, b = pairs.pop()
        places[a] = b
        if (a, b) in tables:
            table, i, j = tables[a, b], len(children[0][a]), len(children[1][b])
            while i and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((children[0][a][i], children[1][b][j]))
    return tuple(places)


def slots(page: Page, reference: str | None) -> list[str]:
    """Name of each block's slot: its place in the reference tree and, below the last matched
    element, the elements that lead to it."""
    tree = page.tree
    places = align(tree, _read_tree(reference)) if reference else tuple(range(len(tree[0])))
    found = []
    for node, *_ in page.blocks:
        below = []
        while places[node] < 0:
            below.append(page.names[node])
            node = page.parents[node]
        found.append("/".join([str(places[node]), *reversed(below)]))
    return found


def _write_tree(page: Page) -> str:
    return " ".join(f"{parent}:{name}" for name, parent in zip(page.names, page.parents, strict=True))


@lru_cache(maxsize=5_000)
def _read_tree(written: str) -> tuple:
    nodes = [node.split(":", 1) for node in written.split(" ")]
    return tuple(name for _, name in nodes), tuple(int(parent) for parent, _ in nodes)


def _hash(text: str) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(text)).astype(np.int64))


def _by_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))


def learn_templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.6) -> DataFrame:
    """The wrapper of each host: (host, reference, constants).

    ``reference`` is the block tree to align with, ``constants`` the slots and texts that are
    template: those found on at least ``min_pages`` pages and ``min_share`` of the host's pages.
    Pages with the same title and blocks count once, so an article that was published many times
    does not become template. All pages count; pages without a host form one group.
    """
    hosted = _by_host(pages)

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [_write_tree(parse(h)) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string())], names=["host", "reference"])

    chosen = hosted.groupBy("host").agg(F.min_by("html", F.xxhash64("page_id")).alias("html"))
    references = sized(chosen.mapInArrow(outline, "host string, reference string"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html, reference in zip(*[batch.column(c).to_pylist() for c in ("host", "html", "reference")], strict=True):
                page = parse(html)
                copy = _hash("\n".join([page.title, *(block[1] for block in page.blocks)]))
                rows += {(host, slot, _hash(block[1]), copy) for slot, block in zip(slots(page, reference), page.blocks, strict=True)}
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["host", "slot", "content", "copy"])

    found = hosted.join(references, "host").select("host", "html", "reference").mapInArrow(places, "host string, slot string, content long, copy long")
    found = checkpointed(found.distinct())
    of_host = found.groupBy("host").agg(F.count_distinct("copy").alias("pages"))
    constant = found.groupBy("host", "slot", "content").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    constant = constant.join(of_host, "host").where(F.col("n") >= min_share * F.col("pages"))
    # At most one text per slot can be on most pages, so the lists are as short as a page.
    constants = constant.groupBy("host").agg(F.collect_list(F.concat_ws(" ", "slot", "content")).alias("constants"))
    return references.join(constants, "host", "left")


def extract_main_text(pages: DataFrame, **settings: float) -> DataFrame:
    """Main text of each whole page: (page_id, url, text).

    Blocks of text are joined by line ends in page order, white space inside a block is one
    space. If articles hold most of a page's text outside of links, only blocks inside them
    count; elsewhere articles are teasers, and blocks that mostly link are left out, but for
    whole paragraphs. ``settings`` are those of ``learn_templates``. A null page, or one without
    content, has an empty text; other columns are ignored and repeated rows are kept.
    """
    wrappers = sized(learn_templates(pages, **settings))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [content(*row) for row in zip(*[batch.column(c).to_pylist() for c in ("html", "reference", "constants")], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return _by_host(pages).join(wrappers, "host", "left").mapInArrow(extract, f"page_id {id_type}, url string, text string")


def content(html: str | None, reference: str | None, constants: list[str] | None) -> str:
    """Text of the blocks of a page that are neither template nor beside the article."""
    page = parse(html)
    blocks = page.blocks
    if constants:
        template = set(constants)
        named = zip(slots(page, reference), blocks, strict=True)
        blocks = [block for slot, block in named if f"{slot} {_hash(block[1])}" not in template]
    sizes = Counter()
    for _, text, linked, article in blocks:
        sizes[article] += len(text) * (1 - linked)
    outside = sizes.pop(None, 0)
    if any(article is not None for *_, article in page.blocks) and sizes.total() >= outside:
        # Teasers and replies are articles too, but stand inside more marks than the page's own.
        most = next((marks for marks in sorted(sizes) if 2 * sum(n for m, n in sizes.items() if m <= marks) >= sizes.total()), 0)
        return "\n".join(text for _, text, _, article in blocks if article is not None and article <= most)
    # Without an article that holds most of the text, articles are teasers for other pages.
    return "\n".join(
        text
        for node, text, linked, article in blocks
        if article is None and (linked <= 0.5 or (page.names[node] == "p" and len(text.split()) >= SENTENCE_WORDS))
    )
