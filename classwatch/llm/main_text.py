"""The main text of web pages, found by scoring the tree of their elements.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out
first, by their elements and by the words in their class, id and role. Every paragraph then
passes points to the elements around it, the nearer the more: one for itself, one for each
comma and up to three for its length, less the share of its text that is links. The element
with the most points, again less its share of links, is the best container. If it belongs
to an article or else to the page's main element, the whole of that is the text; otherwise its
siblings are kept too, unless links make up half of them.

Character references are decoded, white space inside a block becomes one space, and blocks
are joined by one space in page order. A null or empty page, and one that holds nothing but
what is left out, gives an empty text. Pages may be of any length and badly formed: time and
memory grow with the page. Every row gets its own text, repeated ones too, and a column that
is named like the result is replaced by it.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from classwatch.llm.markup import CLOSE, OPEN, TEXT, attributes, decoded, tokens
from classwatch.llm.text import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand on lines of their own and hold others.
CONTAINERS = frozenset(
    "html body main article section div center details fieldset figure hgroup table thead tbody tfoot tr ul ol dl search".split()
)
#: Elements that hold text of their own; opening one ends an open one of the same set.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote address summary figcaption caption legend".split())
LEFT_OUT = frozenset(
    "head nav header footer aside form script style noscript template button select dialog menu iframe object svg math canvas audio video".split()
)
HEAD_ONLY = frozenset("title base link meta style script noscript template".split())
#: Elements that open inside an open one of the same kind by ending it.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"},
}
PLAIN_ENDS = frozenset("p h1 h2 h3 h4 h5 h6".split())

#: Words in a class, id or role that mark what isn't part of an article.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    header masthead footer sidebar aside complementary contentinfo widget widgets
    notice cookie cookies consent gdpr popup modal overlay alert paywall
    comment comments commentlist respond disqus discussion replies
    share sharing social newsletter subscribe signup login related recommended""".split()
)
#: Words that mark an article, and words that say that something is absent or merely beside it.
CONTENT = frozenset("article content main post entry story body text page".split())
BESIDE = frozenset("no has with without hide show".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

LEVELS = 4


def is_marked(text: str) -> bool:
    """Whether the attributes of a tag name something that isn't part of an article."""
    found = attributes(text)
    marked = False
    for name in " ".join(found.get(key, "") for key in ("class", "id", "role")).split():
        words = [w.lower() for w in NAME_WORD.findall(name)]
        if words and all(w in CONTENT for w in words):
            return False
        marked |= bool(words) and words[0] not in BESIDE and any(w in MARKS for w in words)
    return marked


class Element:
    """An element with the range of blocks inside it and its points; ``hidden`` if it or one around it is left out."""

    __slots__ = ("name", "parent", "left_out", "hidden", "start", "end", "points")

    def __init__(self, name: str, parent: Element | None, left_out: bool, start: int):
        self.name, self.parent, self.left_out, self.start, self.end, self.points = name, parent, left_out, start, start, 0.0
        self.hidden = left_out or (parent is not None and parent.hidden)


class Page:
    """The tree of a page and its blocks of text."""

    def __init__(self, page: str):
        self.top = self.root = Element("", None, False, 0)
        self.elements = [self.root]
        self.open_names: dict[str, int] = {}
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.parts: list[str] = []
        self.link_length = 0
        self.forms = 0  # open ones that are left out
        in_link = False
        for kind, name, text in tokens(page):
            if kind == TEXT:
                if not self.top.hidden:
                    self.parts.append(decoded(text))
                    self.link_length += len(text) if in_link else 0
                elif self.top.name == "head" and text.strip():
                    self.close("head")
                    self.parts.append(decoded(text))
            elif kind == OPEN:
                in_link = "href" in text.lower() if name == "a" else in_link
                self.open(name, text)
            elif kind == CLOSE:
                in_link = in_link and name != "a"
                self.close(name)
        while self.top.parent:
            self.pop()
        self.flush()
        self.root.end = len(self.blocks)

    def open(self, name: str, text: str) -> None:
        if self.top.name == "head" and name not in HEAD_ONLY:
            self.pop()
        if name in VOID:
            if name in ("br", "hr"):
                self.parts.append(" ")
            return
        grouped = name in CONTAINERS or name in PARAGRAPHS
        if not grouped and name not in LEFT_OUT:
            return
        if name not in ("button", "select", "svg", "math", "object", "canvas", "audio", "video", "script", "style", "noscript", "template", "iframe"):
            if self.top.name in PLAIN_ENDS:
                self.pop()
            while self.top.name in ENDS.get(name, ()):
                self.pop()
        if self.forms and name in ("article", "main", "h1"):
            self.show_form()
        marked = name not in ("html", "body", "main") and grouped and bool(text) and is_marked(text)
        self.flush()
        self.top = Element(name, self.top, name in LEFT_OUT or marked, len(self.blocks))
        self.forms += name == "form"
        self.elements.append(self.top)
        self.open_names[name] = self.open_names.get(name, 0) + 1

    def show_form(self) -> None:
        """A form around the whole page isn't one to leave out."""
        path = [self.top]
        while path[-1].name != "form":
            path.append(path[-1].parent)
        path[-1].left_out, self.forms = False, self.forms - 1
        for e in reversed(path):
            e.hidden = e.left_out or e.parent.hidden

    def close(self, name: str) -> None:
        if self.open_names.get(name):
            if name in PLAIN_ENDS and self.top.name != name:
                return  # nothing but inline elements can stand between
            while self.top.name != name:
                self.pop()
            self.pop()

    def pop(self) -> None:
        self.flush()
        self.open_names[self.top.name] -= 1
        self.top.end = len(self.blocks)
        self.forms -= self.top.name == "form" and self.top.left_out
        self.top = self.top.parent

    def flush(self) -> None:
        """End the current block of text and pass its points on."""
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        if text:
            self.blocks.append(text)
            self.linked.append(min(self.link_length, len(text)))
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - self.linked[-1] / len(text))
            around = self.top.parent if self.top.name in PARAGRAPHS else self.top
            for level in range(1, LEVELS + 1):
                if around is None:
                    break
                around.points += points / level
                around = around.parent
        self.parts, self.link_length = [], 0

    def text(self) -> str:
        """The blocks of the best container and what belongs to it."""
        if not self.blocks:
            return ""
        lengths = list(accumulate(map(len, self.blocks), initial=0))
        links = list(accumulate(self.linked, initial=0))

        def prose(e: Element) -> float:
            return 1 - (links[e.end] - links[e.start]) / max(1, lengths[e.end] - lengths[e.start])

        best = max(self.elements, key=lambda e: (e.points * prose(e), lengths[e.end] - lengths[e.start]))
        outermost, around = {}, best
        while around:
            outermost[around.name] = around
            around = around.parent
        if whole := outermost.get("article") or outermost.get("main"):
            return " ".join(self.blocks[whole.start : whole.end])
        if best.parent is None:
            return " ".join(self.blocks)
        dropped = [e for e in self.elements if e.parent is best.parent and e is not best and prose(e) < 0.5]
        kept, at = [], best.parent.start
        for e in dropped:
            kept += self.blocks[at : e.start]
            at = e.end
        return " ".join(kept + self.blocks[at : best.parent.end])


def main_text(page: str | None) -> str:
    return Page(page).text() if page else ""


def extract(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Pages with the main ``text`` of their markup and its length ``n_chars`` in code points."""

    def run(column: pa.Array) -> list:
        texts = [main_text(x) for x in column.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return map_texts(pages, html, "text string, n_chars long", run, keep)
