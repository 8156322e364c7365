"""Parse HTML into leaves: runs of visible text between block-level tags, each linked to its element in the DOM tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

# Elements that do not interrupt a run of text.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    "body": ("head",),
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar describe the surrounding layout, not the element's own role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds its class, id and role tokens; ``chars`` is its subtree's text length."""

    tag: str
    names: tuple[str, ...] = ()
    parent: Element | None = None
    hidden: bool = False
    chars: int = 0


@dataclass(eq=False, slots=True)
class Leaf:
    """A run of text directly inside ``element``. ``link_chars`` is the number of characters inside links."""

    text: str
    element: Element
    link_chars: int


@dataclass(frozen=True)
class Page:
    """A parsed page: its elements (parents before children) and its leaves in document order."""

    elements: list[Element]
    leaves: list[Leaf]


def parse_page(source: str | None) -> Page:
    """Parse any string as HTML, tolerating unclosed and unmatched tags as browsers do.

    Scripts, styles, comments and hidden elements produce no text. Character references are decoded and whitespace is
    collapsed. A single ``<br>`` becomes a space, and two in a row end the leaf.
    """
    builder = _PageBuilder()
    parts = _MARKUP.split(source or "")
    builder.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    return builder.finish()


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return (
        tuple(
            word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", raw_names))
        ),
        hidden,
    )


class _PageBuilder:
    def __init__(self) -> None:
        self._top = Element("")
        self._page = Page([self._top], [])
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def text(self, text: str) -> None:
        if self._top.hidden:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._in_link:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_leaf()
            self._pieces.append(" ")
            self._after_break = True
            return
        names, hidden = _parse_attributes(attributes) if attributes else ((), False)
        if tag in INLINE_TAGS:
            self._in_link = self._in_link or tag == "a" and "href" in attributes.lower()
            if not hidden:
                return
        else:
            self._end_leaf()
            while self._top.tag == "p" or self._top.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        if tag not in VOID_TAGS:
            self._top = Element(tag, names, self._top, hidden or self._top.hidden)
            self._page.elements.append(self._top)
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a" or tag not in INLINE_TAGS:
            self._in_link = False
        if tag not in INLINE_TAGS and (self._open[tag] or tag == "p"):
            self._end_leaf()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> Page:
        self._end_leaf()
        for element in self._page.elements[:0:-1]:
            element.parent.chars += element.chars
        return self._page

    def _pop(self) -> str:
        tag, self._top = self._top.tag, self._top.parent
        self._open[tag] -= 1
        return tag

    def _end_leaf(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._page.leaves.append(
                Leaf(text, self._top, min(self._link_chars, len(text)))
            )
            self._top.chars += len(text)
        self._pieces, self._link_chars = [], 0
