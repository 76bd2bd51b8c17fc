"""Main text of web pages, by scoring the tree of their elements.

Every paragraph passes points for its length and its commas to the elements
around it, fewer the further out they are. An element's points are
discounted by the share of its text that stands in links. The element with
the most points is the article or its largest section. What holds it belongs
to the article too, if it is an article element or its other text has few
links; so do siblings with enough points or few links. Menus, dialogs and the like are known by
their element or role and never count, but an article's own header does.
Class names and ids are only hints, and only as a whole: an element named
like an advert or a sidebar counts if it holds most of the page's paragraphs,
and all of them do if little is left without them. Headings, lists and parts
of a line count whatever their names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Content of these elements is no text at all.
RAW = frozenset("script style noscript template svg math iframe object canvas video audio textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a new block of text; all others are part of a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol optgroup option p pre search section select "
    "summary table tbody td tfoot th thead tr ul".split())
#: An element of the first kind ends when one of the second begins inside it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}, "head": {"body"},
            "p": BLOCKS - {"option", "optgroup", "caption", "td", "th", "tr", "tbody", "tfoot", "thead"}}
ASIDE_TAGS = frozenset("nav header footer aside menu dialog search select button head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Words of class names and ids that mark what stands beside the article.
ASIDE_WORDS = frozenset(
    "ad ads adbox advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice overlay pager pagination popup promo promoted promotion recommended related replies reply respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget widgets".split())
#: Words that may stand beside those in a name without changing what it marks, as in ``site-footer``.
PLAIN_WORDS = frozenset(
    "area articles bar block bottom box buttons column container content inner item items left link links list main my news "
    "outer page panel policy posts primary right row secondary section site slot top unit user wrap wrapper".split())
#: Names that mark what readers wrote, which can be longer than the article.
READERS_WORDS = frozenset("comment comments commentlist disqus replies reply respond".split())
#: Names that do so outside of an article; inside, they are a section of it.
READERS_OUTSIDE = frozenset("discussion discussions responses".split())
#: Elements whose names say nothing, since they are too small to hold something else.
NAMELESS = frozenset("html body main article p pre h1 h2 h3 h4 h5 h6 li dt dd td th tr ul ol dl caption figcaption".split())
#: Share of the page's paragraphs below which names have hidden too much.
LITTLE = 0.25
#: Share of links below which text is no list of links.
FEW_LINKS = 0.25
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(hidden)(?![\w-])""")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """One block element, with what it and all inside it hold: points, text, text in links, paragraphs, and a title.

    ``named`` says that its own name marks something beside the article, and
    ``readers`` that it is what readers wrote.
    """

    __slots__ = ("tag", "parent", "aside", "article", "named", "readers", "titled", "points", "chars", "linked", "prose")

    def __init__(self, tag: str, parent: Element | None, attributes: str = "") -> None:
        self.tag, self.parent = tag, parent
        self.article = tag in ("article", "main") or parent is not None and parent.article
        self.aside = parent is not None and parent.aside or _stands_aside(tag, attributes, self.article)
        self.named, self.readers = _hints(tag, attributes, self.article)
        self.titled, self.points, self.chars, self.linked, self.prose = tag == "h1", 0.0, 0, 0, 0

    def around(self) -> Iterator[Element]:
        """The element itself and all around it, from the inside out."""
        node: Element | None = self
        while node is not None:
            yield node
            node = node.parent

    def worth(self) -> float:
        return self.points * (1 - self.linked / max(1, self.chars)) * (1.5 if self.tag in ("article", "main") else 1)


class Block(NamedTuple):
    """A block of text, how many characters of it stand in links, and the element around it."""

    text: str
    linked: int
    element: Element

    def prose(self) -> int:
        """Its characters, if it is a paragraph by its element or its length and not a list of links."""
        size = len(self.text)
        return size if (self.element.tag in ("p", "pre", "blockquote") or size >= 80) and self.linked < 0.5 * size else 0


def _stands_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is hidden, or stands aside by its tag or role; an article has a header of its own."""
    if tag in ASIDE_TAGS and not (tag == "header" and in_article):
        return True
    if not attributes.strip() or tag in ("html", "body", "main", "article"):
        return False
    for name, *values, hidden in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if hidden or name == "hidden" or name == "aria-hidden" and value.lower() == "true" \
                or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I) \
                or name == "role" and value.lower() in ASIDE_ROLES:
            return True
    return False


def _hints(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether one of an element's names marks something beside the article, and whether that is what readers wrote.

    A name counts only as a whole: each of its words must mark such a thing
    or say nothing. A form is one by its tag.
    """
    if tag in NAMELESS or not attributes.strip():
        return tag == "form", False
    named, readers = tag == "form", False
    for name, *values, _ in ATTRIBUTE.findall(attributes):
        for value in "".join(values).split() if name.lower() in ("class", "id") else ():
            words = {w.lower() for w in NAME_WORDS.findall(value)}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS:
                named, readers = True, readers or bool(words & READERS_WORDS)
            elif words and words <= READERS_OUTSIDE | PLAIN_WORDS and words & READERS_OUTSIDE and not in_article:
                named = readers = True
    return named, readers


def blocks_of(html: str) -> tuple[list[Block], list[Element]]:
    """The blocks of text outside of what stands aside, and all elements, each after the one around it."""
    root = Element("html", None)
    here, line, linked, in_link, found, elements, open_tags = root, [], 0, False, [], [root], Counter({"html": 1})

    def end_block() -> None:
        nonlocal line, linked
        text = " ".join(unescape("".join(line)).split()) if line else ""
        if text and not here.aside:
            found.append(Block(text, min(linked, len(text)), here))
        line, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            line.append(text)
            linked += len(text) * in_link

    at = 0
    hidden_inline: list[str] = []
    while (m := TOKEN.search(html, at)) is not None:
        if not hidden_inline:
            add(html[at:m.start()])
        at = m.end()
        close, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if not close and tag in RAW:
            # Up to the end tag of the same name, or to the end of the page.
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in VOID:
            if tag in ("br", "hr"):
                add(" ")
        elif tag == "a":
            in_link = not close
        elif tag not in BLOCKS:
            if hidden_inline:
                if tag == hidden_inline[-1]:
                    hidden_inline = hidden_inline[:-1] if close else [*hidden_inline, tag]
            elif not close and (tag == "button" or attributes and _stands_aside(tag, attributes, here.article)):
                hidden_inline = [tag]
        else:
            end_block()
            hidden_inline, in_link = [], False
            if close:
                while open_tags[tag] and here.parent is not None:
                    open_tags[here.tag] -= 1
                    last, here = here.tag, here.parent
                    if last == tag:
                        break
            elif tag not in ("html", "body") or here is root:
                while here.parent is not None and tag in ENDED_BY.get(here.tag, ()):
                    open_tags[here.tag] -= 1
                    here = here.parent
                here = Element(tag, here, attributes)
                elements.append(here)
                open_tags[tag] += 1
    add(html[at:])
    end_block()
    return found, elements


def article_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """The blocks that may belong to the article, judged by elements, roles and names, and all elements."""
    blocks, elements = blocks_of(html)
    for element in reversed(elements[1:]):
        element.parent.titled |= element.titled
    of_readers: set[int] = set()
    for element in elements:
        if element.readers and not element.titled or id(element.parent) in of_readers:
            of_readers.add(id(element))
    written = [b for b in blocks if id(b.element) not in of_readers]
    for block in written:
        block.element.prose += block.prose()
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
    total, beside = elements[0].prose, set()
    for element in elements:
        if element.named and 2 * element.prose <= total or id(element.parent) in beside:
            beside.add(id(element))
    left = [b for b in written if id(b.element) not in beside]
    if sum(b.prose() for b in left) >= LITTLE * total and (total or len(written) == len(blocks)):
        return left, elements
    return written if total else blocks, elements


def _whole_article(best: Element) -> Element:
    """The article that the best element is a part of: the nearest article or main element, or the widest container of text."""
    for tag in ("article", "main"):
        for node in best.around():
            if node.tag == tag:
                return node
    whole = best
    for node in best.around():
        if node.tag in ("html", "body") or node.linked - whole.linked > FEW_LINKS * (node.chars - whole.chars):
            break
        whole = node
    return whole


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    blocks, elements = article_blocks(html or "")
    if not blocks:
        return ""
    for text, linked, element in blocks:
        # A paragraph's own element passes its points on; text right inside a container counts for that.
        inner = element.tag in ("p", "pre", "blockquote", "li", "td", "dd", "dt", "h1", "h2", "h3", "h4", "h5", "h6")
        scored = element.parent if inner and element.parent is not None else element
        scored.points += 1 + len(re.findall("[,،、，]", text)) + min(len(text) / 100, 3)
        element.chars += len(text)
        element.linked += linked
    for element in reversed(elements[1:]):
        element.parent.points += element.points / 2
        element.parent.chars += element.chars
        element.parent.linked += element.linked
    best = max((e for e in elements if e.points), key=Element.worth)
    least = max(2.0, 0.2 * best.worth())
    whole = _whole_article(best)
    belongs: set[int] = set()
    for node in elements:
        # Beside the article, a plain container needs points of its own; sections, tables, quotes and the like only few links.
        if node is whole or id(node.parent) in belongs or node.parent is not None and node.parent is whole.parent \
                and (node.worth() >= least or node.tag != "div" and node.linked < FEW_LINKS * node.chars):
            belongs.add(id(node))
    return "\n".join(text for text, _, element in blocks if id(element) in belongs)


def extracted(html: Column) -> Column:
    """The main text of each page; empty for a null or empty one."""

    @F.pandas_udf("string")
    def texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None)

    return texts(html)
