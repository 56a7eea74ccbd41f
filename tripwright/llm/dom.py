"""A forgiving reader of web pages: elements with their attributes, and text in page order."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Never part of a page's text.
UNSEEN = frozenset("head script style template noscript iframe noembed noframes form button select textarea svg object".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Parts of running text. Without a name of their own they belong to what is around them.
TEXT_PARTS = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr td th tbody thead tfoot caption figcaption ul ol dl table figure math".split())
#: An opening tag of the second kind ends an open element of the first kind.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}


@dataclass
class Element:
    tag: str
    attributes: str
    parent: int
    depth: int
    children: list[int] = field(default_factory=list)

    def named(self) -> bool:
        return bool(self.attributes and NAMES.search(self.attributes))

    def tokens(self) -> set[str]:
        """The tag and the lower-cased words of class, id, role and itemprop."""
        names = (a or b or c for _, a, b, c in NAMES.findall(self.attributes)) if self.attributes else ()
        return {self.tag, *(w.lower() for name in names for w in TOKEN.findall(name))}


@dataclass
class Page:
    """elements[0] stands for the whole page. texts: (element, text) in page order; element -1 ends a block."""

    elements: list[Element]
    texts: list[tuple[int, str]]


def parse(html: str | None) -> Page:
    """Read a page. Missing end tags are supplied, stray ones ignored; a null page is empty."""
    html = html or ""
    elements, texts = [Element("", "", -1, 0)], []
    stack, at, end = [0], 0, len(html)

    def add_text(low: int, high: int) -> None:
        if low < high:
            text = html[low:high]
            texts.append((stack[-1], unescape(text) if "&" in text else text))

    while at < end:
        match = MARKUP.search(html, at)
        if match is None:
            add_text(at, end)
            break
        add_text(at, match.start())
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        block = tag not in INLINE and tag != "br"
        if block:
            texts.append((-1, ""))
        elif tag == "br":
            texts.append((stack[-1], " "))
        if match[1]:
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag == tag:
                    del stack[i:]
                    break
            continue
        if block and tag not in EMPTY:
            for i in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[i]].tag
                if open_tag == "p" or tag in ENDED_BY.get(open_tag, ()):
                    del stack[i:]  # and the inline elements left open in it
                    break
                if open_tag not in INLINE:
                    break
        if tag in EMPTY:
            continue
        elements.append(Element(tag, match[3], stack[-1], len(stack)))
        elements[stack[-1]].children.append(len(elements) - 1)
        stack.append(len(elements) - 1)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*/?>", re.I).search(html, at)
            add_text(at, close.start() if close else end)
            at = close.end() if close else end
            stack.pop()
    return Page(elements, texts)
