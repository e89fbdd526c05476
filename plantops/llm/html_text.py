"""The main text of web pages by composite text density.

A page becomes a tree of elements. Scripts, styles, forms and elements that name
themselves as menus, adverts, notices or comments are no content, unless the name
can't be meant so, as they hold the page's article or most of its text. The page's header
is no content either, but an article's own header is. For the rest, an
element's density is its characters per tag, lowered by the share of characters
inside links. The sum of its children's densities tells how much of the page's
text an element holds directly; the element with the largest sum is the core of
the main text. The lowest density on the path from the core up to the body is the
threshold. Everything beside that path is judged by itself: what is at least that
dense belongs to the article, as do headings before it and short blocks between its
parts; blocks that are mostly links don't. On pages with ``<article>`` or ``<main>``
only those and what they hold count as dense.

Text comes out in page order, one line for each block, with character references
decoded and white space inside a block as single spaces.

Odd input: null and empty pages give an empty text, as do pages without any text
outside the excluded elements. Unclosed, crossed and unknown tags are allowed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

ARTICLES = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp"
             " small span strike strong sub sup time tt u var wbr".split())
EXCLUDED = set("script style noscript template head title nav header footer aside button select textarea"
               " iframe object svg canvas dialog menu".split())
# Words in a class, id or role by which elements outside the article name themselves.
ASIDE = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo|nav|navigation|navbar|menu"
    r"|breadcrumbs?|header|masthead|footer|sidebar|side|aside|complementary|contentinfo|cookies?|consent|gdpr|notice"
    r"|popup|modal|newsletter|subscribe|signup|comments?|replies|disqus|share|sharing|social|related|recommended"
    r"|search|login|pagination|pager|widget)(?:$|[\s_-])", re.I)
REPLY = re.compile(r"(?:^|[\s_-])(comments?|reply|replies|related|promo|sponsored)(?:$|[\s_-])", re.I)
# An element's name or being a form doesn't count if it has more than this share of the page's
# unlinked text. Comments can be longer than their article, so theirs counts until little else is left.
MOST, MOST_REPLIES = 0.5, 0.9
# Starting one of these closes an open one of the same row, up to the element that bounds it.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
BOUNDS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
          "th": ("tr", "table"), "option": ("select",)}


class Element:
    """An element with its children and texts in page order."""

    __slots__ = ("tag", "parts", "parent", "excluded", "name", "free", "own", "chars", "linked", "headed", "tags", "density",
                 "total", "peak", "article")

    def __init__(self, tag: str, parent: Element | None, excluded: bool, name: str = ""):
        self.tag, self.parent, self.excluded, self.name, self.parts = tag, parent, excluded, name, []
        self.free = self.own = self.chars = self.linked = self.headed = self.tags = 0
        self.density = self.total = self.peak = 0.0
        self.article = tag in ARTICLES


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.order = [Element("document", None, False)]
        self.at = self.order[0]
        self.open = Counter()

    def _leave(self, node: Element) -> None:
        """Closes ``node``, which is open, and all that is open inside it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: tuple, bounds: tuple = ()) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent is not None and node.tag not in bounds:
            if node.tag in tags:
                self._leave(node)
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], BOUNDS[tag])
        elif tag not in INLINE and tag not in VOID:
            self._close(("p",), ("article", "section", "div", "td", "li", "blockquote", "body"))
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        # A page or an article may say in its class that it has a sidebar; only comments are articles of their own.
        pattern = REPLY if tag == "article" else ASIDE
        aside = pattern.search(named) if named and tag not in ("html", "body", "main") else None
        name = aside[1].lower() if aside else "form" if tag == "form" else ""
        hidden = any(name == "hidden" for name, _ in attrs)
        # An article's own header has its title and lead.
        titled = tag == "header" and any(self.open[article] for article in ARTICLES)
        if titled and name == "header":
            name = ""
        node = Element(tag, self.at, tag in EXCLUDED and not titled or hidden or self.at.excluded, name)
        self.at.parts.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.at.tag == tag and tag in ("svg", "path", "iframe"):
            self._leave(self.at)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close((tag,))

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)
        self.at.own += _length(data)


def _length(text: str) -> int:
    return sum(map(len, text.split()))


def _density(chars: int, linked: int, tags: int) -> float:
    return chars / max(tags, 1) * (1 - linked / max(chars, 1))


def _exclude_named(order: list[Element]) -> None:
    """Excludes forms and elements named as no content, but not those with the article."""
    for node in reversed(order):
        if not node.excluded and node.tag != "a":
            node.free += node.own
            if node.parent is not None:
                node.parent.free += node.free
    most = lambda name: order[0].free * (MOST_REPLIES if REPLY.search(name) else MOST)

    # The page's article is the longest that isn't named as a reply or inside of one.
    replies = {order[0]: False}
    for node in order[1:]:
        replies[node] = replies[node.parent] or bool(node.name and REPLY.search(node.name))
    at = max((node for node in order if node.tag in ARTICLES and node.free and not replies[node]),
             key=lambda node: node.free, default=None)
    around = set()
    while at is not None:
        around.add(at)
        at = at.parent

    # Many elements of one name can hold the text together, as where each paragraph is a widget.
    named, inside, held = [], {order[0]: frozenset()}, Counter()
    for node in order[1:]:
        names = inside[node.parent]
        if node.name and not node.excluded and node not in around and node.free <= most(node.name):
            named.append(node)
            if node.name not in names:
                held[node.name] += node.free
                names = names | {node.name}
        inside[node] = names
    for node in named:
        node.excluded = held[node.name] <= most(node.name)
    for node in order[1:]:
        node.excluded |= node.parent.excluded


def _measure(order: list[Element]) -> None:
    """Densities of all elements, children before parents."""
    for node in reversed(order):
        if node.excluded:
            continue
        node.chars += node.own
        if node.tag == "a":
            node.linked = node.chars
        elif node.tag in HEADINGS:
            node.headed = node.chars
        node.density = _density(node.chars, node.linked, node.tags)
        if 2 * node.linked <= node.chars:
            node.peak = max(node.peak, node.density)
        up = node.parent
        if up is not None:
            up.chars += node.chars
            up.linked += node.linked
            up.headed += node.headed
            up.tags += node.tags + 1
            up.total += node.density
            up.peak = max(up.peak, node.peak)
            up.article |= node.article and node.chars > 0


def _groups(parent: Element) -> Iterator[list]:
    """The blocks in an element; texts and inline elements in a row are one."""
    row: list = []
    for part in parent.parts:
        if isinstance(part, str) or part.tag in INLINE or part.tag in VOID:
            row.append(part)
        elif not part.excluded:
            if row:
                yield row
            yield [part]
            row = []
    if row:
        yield row


def _leave_out_links(node: Element) -> None:
    """Excludes the blocks inside ``node`` that are mostly links."""
    left = [node]
    while left:
        for part in left.pop().parts:
            if isinstance(part, Element) and not part.excluded and part.tag not in INLINE:
                part.excluded = 2 * part.linked > part.chars
                left.append(part)


def _article_parts(parent: Element, core: Element, threshold: float, marked: bool) -> list:
    """What belongs to the article among the parts of ``parent``, which holds its ``core``.

    ``marked`` says that the page marks its articles and that ``parent`` is outside them.
    """
    groups, kinds = list(_groups(parent)), []
    for group in groups:
        inner = [part for part in group if isinstance(part, Element) and not part.excluded]
        chars = sum(_length(part) for part in group if isinstance(part, str)) + sum(part.chars for part in inner)
        linked, tags = sum(part.linked for part in inner), sum(part.tags + (part.tag in INLINE) for part in inner)
        if any(part is core for part in inner):
            kinds.append("article")
        elif 2 * linked > chars:
            kinds.append("links")
        elif any(part.article for part in inner) or (not marked and chars and _density(chars, linked, tags) >= threshold):
            kinds.append("article")
        elif not marked and any(part.peak >= threshold for part in inner):
            kinds.append("article")
            for part in inner:
                _leave_out_links(part)
        else:
            kinds.append("heading" if 2 * sum(part.headed for part in inner) > chars else "short")
    dense = [i for i, kind in enumerate(kinds) if kind == "article"]
    first = at = dense[0]
    while at > 0 and kinds[at - 1] != "links":
        at -= 1
        if kinds[at] == "heading":
            first = at
    return [part for i in range(first, dense[-1] + 1) if kinds[i] != "links" and not (marked and kinds[i] == "short")
            for part in groups[i]]


def _main_element(order: list[Element]) -> Element:
    """The element with the article, without the parts that don't belong to it."""
    content = [node for node in order if not node.excluded and node.chars]
    articles = [node for node in content if node.tag in ARTICLES]
    core = max(articles or content, key=lambda node: (node.total or node.density, node.chars), default=order[0])
    path = [core]
    while path[-1].parent is not None and path[-1].tag != "body":
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    outermost = max((i for i, node in enumerate(path) if node.tag in ARTICLES), default=len(path))
    for i, parent in enumerate(path[1:], 1):
        parent.parts = _article_parts(parent, path[i - 1], threshold, i > outermost)
    return path[-1]


def _blocks(node: Element) -> Iterator[str]:
    """The text of an element's blocks; parts of a line come first, then ``\\n`` ends it."""
    stack = [iter((node,))]
    closing = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if closing.pop():
                yield "\n"
        elif isinstance(part, str):
            yield part.replace("\n", " ")
        elif not part.excluded:
            block = part.tag not in INLINE
            if block:
                yield "\n"
            stack.append(iter(part.parts))
            closing.append(block)


def main_text(html: str | None) -> str:
    """The article of one page."""
    if not html:
        return ""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    _exclude_named(builder.order)
    _measure(builder.order)
    lines = "".join(_blocks(_main_element(builder.order))).split("\n")
    return "\n".join(line for line in (" ".join(line.split()) for line in lines) if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = pa.array([main_text(html.as_py()) for html in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, rows.withColumnRenamed("html", "text").schema)
