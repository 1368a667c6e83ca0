"""The elements of a web page and the text in them, read in one pass.

Elements are told apart by their path: the names and classes from the page down.
Only elements that make blocks have one; text in bold or in a link belongs to the
block around it. The reader forgives what browsers forgive: missing end tags, stray
ones, and unescaped signs.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b
from typing import NamedTuple

# A comment, a declaration, or a tag: slash, name and attributes.
_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"']++){0,500}+)[^>]*>)""", re.S
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong "
    "sub sup time tt u var wbr img picture source map area nobr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What stands in these is no text of the page.
UNSEEN = frozenset("script style title textarea template noscript iframe object svg math canvas audio video".split())

# Elements, roles and words of class names or ids for the parts around an article.
FRAME_TAGS = frozenset("nav footer aside form menu dialog select button fieldset".split())
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices popup modal overlay newsletter subscribe subscription sidebar complementary comment comments respond disqus menu nav "
    "navbar navigation breadcrumb breadcrumbs footer contentinfo masthead toolbar share sharing social related recommended "
    "pagination pager search login signup".split()
)
# Words that name the element of an article on pages that don't use the element for it.
MAIN_WORDS = frozenset("main content article post entry story".split())
# A class such as has-sidebar speaks of something else on the page.
_ELSEWHERE = re.compile(r"^(has|no|not|with|without|is)[-_]")

# An element that starts closes these before it, if they are open right above.
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"),
    "tbody": ("td", "th", "tr", "thead", "tbody"), "tfoot": ("td", "th", "tr", "tbody"),
}

PLAIN, FRAME, HEADER, MAIN, ARTICLE, TITLE = range(6)


class Element(NamedTuple):
    path: int
    parent: int
    kind: int


class Page(NamedTuple):
    """elements by number, the outermost first; how often each occurs; blocks of (element, linked, text)."""

    elements: list[Element]
    counts: list[int]
    blocks: list[tuple[int, bool, str]]


def _label(name: str, attributes: str) -> tuple[str, int]:
    """What tells an element apart from others in the same place, and its kind."""
    classes = [c for _, value in _NAMED.findall(attributes) for c in value.strip("\"'").split() if not _ELSEWHERE.match(c)]
    words = {w.lower() for c in classes for w in _WORDS.findall(c)}
    label = " ".join([name, *sorted(words)])
    if name in ("html", "body"):
        return name, PLAIN
    if name == "article":
        return label, FRAME if words & {"comment", "comments"} else ARTICLE
    if name == "main":
        return label, MAIN
    if name in FRAME_TAGS or words & FRAME_WORDS:
        return label, FRAME
    if name in ("div", "section", "td") and words & MAIN_WORDS:
        return label, MAIN
    if name == "header" or "header" in words:
        return label, HEADER
    return label, TITLE if name == "h1" else PLAIN


class Reader:
    """Reads pages, and keeps what it learned about tags and paths for the next ones."""

    KEPT = 1 << 16

    def __init__(self):
        self.labels: dict[tuple[str, str], tuple[str, int]] = {}
        self.paths: dict[tuple[int, str], int] = {}

    def label(self, name: str, attributes: str) -> tuple[str, int]:
        found = self.labels.get((name, attributes))
        if found is None:
            if len(self.labels) > self.KEPT:
                self.labels.clear()
            found = self.labels[name, attributes] = _label(name, attributes)
        return found

    def path(self, parent: int, label: str) -> int:
        found = self.paths.get((parent, label))
        if found is None:
            if len(self.paths) > self.KEPT:
                self.paths.clear()
            digest = blake2b(f"{parent} {label}".encode("utf-8", "replace"), digest_size=8).digest()
            found = self.paths[parent, label] = int.from_bytes(digest, "little", signed=True)
        return found

    def read(self, page: str) -> Page:
        """The page's outline. Parts around the article are elements without anything in them but their text."""
        elements, counts, blocks = [Element(0, -1, PLAIN)], [1], []
        known: dict[tuple[int, str], int] = {}
        names, stack, open_names = [""], [0], {}
        pieces: list[str] = []
        linked, at = False, 0

        def finish():
            if pieces:
                text = " ".join("".join(pieces).split())
                pieces.clear()
                if text:
                    blocks.append((stack[-1], finish.linked, text))
            finish.linked = True

        finish.linked = True
        last = page.rfind(">") + 1
        while tag := _TAG.search(page, at, last):
            if tag.start() > at:
                text = page[at : tag.start()]
                pieces.append(html.unescape(text) if "&" in text else text)
                finish.linked &= linked or text.isspace()
            at = tag.end()
            slash, name, attributes = tag.groups()
            if name is None:
                if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                    at = len(page)
                continue
            name = name.lower()
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                linked = not slash
            elif name in INLINE:
                pass
            elif slash:
                finish()
                if open_names.get(name):
                    while True:
                        stack.pop()
                        closed = names.pop()
                        open_names[closed] -= 1
                        if closed == name:
                            break
            elif name in UNSEEN:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:
                finish()
                if name in VOID or name in ("html", "body") and open_names.get(name):
                    continue
                while names[-1] == "p" or names[-1] in _CLOSES.get(name, ()):
                    stack.pop()
                    open_names[names.pop()] -= 1
                above = stack[-1]
                if elements[above].kind != FRAME:
                    label, kind = self.label(name, attributes)
                    number = known.get((above, label))
                    if number is None:
                        number = known[above, label] = len(elements)
                        elements.append(Element(self.path(elements[above].path, label), above, kind))
                        counts.append(0)
                    counts[number] += 1
                    above = number
                stack.append(above)
                names.append(name)
                open_names[name] = open_names.get(name, 0) + 1
        if at < len(page):
            pieces.append(html.unescape(page[at:]))
            finish.linked &= linked
        finish()
        return Page(elements, counts, blocks)
