"""Main text of web pages by tag-path ratios.

Every text node has a path of tags from the root.  Articles repeat a few
paths with much text and punctuation; menus repeat paths with short, bare
entries.  Per page, text length and punctuation are summed by path, divided
by the number of nodes on it, fused, and smoothed along the page.  Paths over
the threshold select nodes, and the element that holds them is the article:
its short lines belong to the text as well.

Tags and labels tell what stands beside an article, such as menus and comments.
Some pages put such a tag or label around the article itself; there the selected
text overrules it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame

from shelfwise.llm.texts import annotate

MARKUP = re.compile(r"<!--|<[!?]|</?([a-zA-Z][^\s/>]*)")
#: One attribute: a name, which may hold stray quotes, and perhaps a sign before its value.
ATTRIBUTE = re.compile(r"[\s/]*(?:[^\s/>][^\s/>=]*\s*(=\s*)?)?")
UNQUOTED = re.compile(r"[^\s>]*")
LABEL = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?、。，]")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is not markup; it ends at their own end tag.
RAW = frozenset("script style title textarea noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
                   " strong sub sup time tt u var wbr".split())
#: A start tag on the left ends an open element of these kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("html body main article section div td table tbody tr".split())
#: Elements and words in class, id or role that mark what is not the article, unless it stands inside.
ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice popup"
    " promo promoted related respond search share sharing sidebar signup skip social sponsor sponsored subscribe widget".split())

#: Of these, elements that hold an article only if it is tagged as one, and words for replies, which can outweigh it.
MENU_TAGS = frozenset("nav footer aside button select dialog menu".split())
REPLY_WORDS = frozenset("comment comments disqus respond".split())


@dataclass
class Element:
    tag: str
    parent: "Element | None"
    path: int  # the same for elements with the same tags from the root
    marks: frozenset[str]
    in_article: bool = False
    inside: bool = False
    aside: bool = False
    weight: float = 0.0
    prose: int = 0
    articles: int = 0
    mains: int = 0
    children: list = field(default_factory=list)

    def __post_init__(self):
        self.in_article = self.tag in ("article", "main") or self.parent is not None and self.parent.in_article


@dataclass
class Node:
    owner: Element
    block: int
    text: str


def _marks(tag: str, attributes: str, parent: Element) -> frozenset[str]:
    """The tag or words that mark an element as not the article."""
    if tag in ASIDE_TAGS or tag == "header" and not parent.in_article:
        return frozenset((tag,))
    if tag in ("html", "body", "article", "main", "header") or not attributes:
        return frozenset()
    return ASIDE_WORDS.intersection(w for m in LABEL.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()))


def _tag_end(html: str, at: int) -> int:
    """Where the tag whose name ends at ``at`` is over; one without an end takes the rest of the page.

    A quoted value may hold anything, but the tag must go on properly after it.
    Otherwise its end quote is missing, and it is read like a value without quotes.
    """
    while at < len(html) and html[at] != ">":
        m = ATTRIBUTE.match(html, at)
        at = max(m.end(), at + (m.end() == at))
        if m[1]:
            close = html.find(html[at], at + 1) if html[at:at + 1] in ("'", '"') else -1
            whole = close > 0 and (close + 1 == len(html) or html[close + 1] in " \t\n\r\f/>")
            at = close + 1 if whole else UNQUOTED.match(html, at).end()
    return at + 1


def text_nodes(html: str) -> tuple[list[Element], list[Node]]:
    """All elements, parents first, and all text nodes in page order, each with the number of its block."""
    root = top = Element("", None, 0, frozenset())
    elements, paths, still_open = [root], {}, Counter()
    nodes, block, at, size = [], 0, 0, len(html)

    def close(upto: Element) -> Element:
        element = top
        while element is not upto.parent:
            still_open[element.tag] -= 1
            element = element.parent
        return element

    while at < size:
        m = MARKUP.search(html, at)
        start = m.start() if m else size
        if start > at:
            nodes.append(Node(top, block, unescape(html[at:start])))
        if not m:
            break
        if not m[1]:
            end = html.find("-->" if m[0] == "<!--" else ">", m.end())
            at = size if end < 0 else end + (3 if m[0] == "<!--" else 1)
            continue
        at = _tag_end(html, m.end())
        tag = m[1].lower()
        if tag not in INLINE:
            block += 1
        if m[0][1] == "/":
            if still_open[tag]:
                open_element = top
                while open_element.tag != tag:
                    open_element = open_element.parent
                top = close(open_element)
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        closed = CLOSES.get(tag) or (() if tag in INLINE else ("p",))
        if any(still_open[t] for t in closed):
            open_element = top
            while open_element.tag not in closed and (open_element.tag in INLINE or open_element.tag == "p"):
                open_element = open_element.parent
            if open_element.tag in closed:
                top = close(open_element)
        path = paths.setdefault((top.path, tag), len(paths) + 1)
        child = Element(tag, top, path, _marks(tag, html[m.end():at - 1], top))
        top.children.append(child)
        elements.append(child)
        still_open[tag] += 1
        top = child
    return elements, nodes


def _selected(nodes: list[Node]) -> list[Node]:
    """Nodes whose path has a high smoothed ratio of text and punctuation to nodes."""
    sums = defaultdict(lambda: [0, 0, 0])
    for n in nodes:
        of = sums[n.owner.path]
        of[0] += len(n.text)
        of[1] += len(PUNCTUATION.findall(n.text))
        of[2] += 1
    fused = [sums[n.owner.path][0] * (1 + sums[n.owner.path][1]) / sums[n.owner.path][2] ** 2 for n in nodes]
    padded = [fused[0], *fused, fused[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]
    least = 0.5 * sum(smooth) / len(smooth)
    return [n for n, value in zip(nodes, smooth) if value >= least]


def _holds_article(element: Element, root: Element) -> bool:
    """Whether a marked element stands around the article: a tagged one, or most of the selected prose."""
    least = root.prose if element.marks & REPLY_WORDS else root.prose // 2 + 1
    most = element.prose >= max(1, least)
    if element.articles:
        return most or root.articles == 1
    return element.mains > 0 or most and not root.articles and not root.mains and element.tag not in MENU_TAGS


def _set_asides(elements: list[Element], shown: list[Node]) -> None:
    """Mark every element that is not the article or part of it."""
    if not any(e.marks for e in elements):
        return
    for n in _selected(shown):
        if PUNCTUATION.search(n.text):
            n.owner.prose += len(n.text)
    for e in reversed(elements[1:]):
        e.parent.prose += e.prose
        e.parent.articles += e.articles + (e.tag == "article")
        e.parent.mains += e.mains + (e.tag == "main")
    for e in elements[1:]:
        e.aside = e.parent.aside or bool(e.marks) and not _holds_article(e, elements[0])


def main_text(html: str | None) -> str:
    """The article's text: white space inside a block and between blocks becomes one space."""
    elements, nodes = text_nodes(html or "")
    shown = [n for n in nodes if not n.text.isspace()]
    if shown:
        _set_asides(elements, shown)
    nodes = [n for n in nodes if not n.owner.aside]
    shown = [n for n in shown if not n.owner.aside]
    if not shown:
        return ""
    for n in _selected(shown):
        n.owner.weight += len(n.text)
    for element in reversed(elements[1:]):
        element.parent.weight += element.weight
    article = elements[0]
    while article.tag != "article":
        inner = [c for c in article.children if c.tag in HOLDERS and c.weight >= 0.9 * article.weight]
        if len(inner) != 1 or any(c.tag in ("h1", "h2", "p") and not c.aside for c in article.children):
            break
        article = inner[0]
    blocks: dict[int, list[str]] = defaultdict(list)
    for element in elements:
        element.inside = element is article or element.parent is not None and element.parent.inside
    for n in nodes:
        if n.owner.inside:
            blocks[n.block].append(n.text)
    return " ".join(" ".join(" ".join("".join(parts).split()) for parts in blocks.values()).split())


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by ``text`` and ``n_chars`` (its code points).

    Null and empty pages, and pages with nothing but menus and the like, have an empty text.
    """
    def texts(values):
        found = [main_text(v) for v in values]
        return [found, [len(t) for t in found]]

    return annotate(pages, html, lambda: texts, "text string, n_chars bigint")
