"""Per-leaf features for the block labeller: hashed tag path and word vectors, plus numeric text and layout features."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.html_blocks import Element, Leaf, Page
from tablewright.llm.words import ASCII_LOWERCASE_TABLE, TokenizedTexts

# Tags and class, id or role tokens that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion foot footer gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses search
    share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget
    """.split())
# Class, id or role tokens that indicate the article itself.
ARTICLE_NAMES = frozenset("article entry post story".split())
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Elements that group prose without starting a new container.
_GROUPING_TAGS = PROSE_TAGS - {"td"} | {"dl", "figure", "ol", "ul"}
_WRAPPER_TAGS = ("article", "div", "form")

PATH_WIDTH = 128
OWN_WIDTH = 32
WORD_WIDTH = 64
FIGURES = 16
FEATURE_DIM = PATH_WIDTH + OWN_WIDTH + WORD_WIDTH + FIGURES


class ElementContext(NamedTuple):
    """Context that an element inherits from its ancestors.

    ``box`` is the nearest container (an element not in ``_GROUPING_TAGS``), and ``depth`` counts nested containers.
    """

    path: int
    depth: int
    box: Element | None
    in_clutter: bool
    in_article: bool
    in_main: bool
    with_headline: bool


@dataclass(frozen=True)
class PageOutline:
    """A page's leaves, each with its element context and the fraction of the page's prose that is in its container."""

    leaves: list[Leaf]
    places: list[ElementContext]
    shares: list[float]

    @classmethod
    def of(cls, page: Page) -> PageOutline:
        context_by_element = _build_element_contexts(page)
        contexts = [context_by_element[leaf.element] for leaf in page.leaves]
        prose_chars: Counter[Element | None] = Counter()
        for leaf, context in zip(page.leaves, contexts):
            if not context.in_clutter:
                prose_chars[context.box] += len(leaf.text) - leaf.link_chars
        total_chars = prose_chars.total() or 1
        return cls(
            page.leaves,
            contexts,
            [prose_chars[context.box] / total_chars for context in contexts],
        )

    @property
    def marks_article(self) -> bool:
        """Whether any non-boilerplate leaf is inside article markup."""
        return any(
            context.in_article and not context.in_clutter for context in self.places
        )

    def figures(self) -> list[tuple[float, ...]]:
        """Return per-leaf text statistics, position relative to the previous leaf and main prose, and markup flags."""
        if not self.leaves:
            return []
        has_article_markup = self.marks_article
        prev_contexts = self.places[:1] + self.places
        dominant_context = self.places[self.shares.index(max(self.shares))]
        return [
            (
                math.log1p(len(leaf.text)) / 3 - 1,
                leaf.link_chars / len(leaf.text),
                leaf.text[-1] in ".!?",
                leaf.element.tag in PROSE_TAGS,
                leaf.element.tag == "h1",
                prose_share,
                context.box is prev_context.box,
                math.tanh(context.depth - prev_context.depth),
                math.tanh(context.depth - dominant_context.depth),
                context.box.parent is dominant_context.box,
                context.box.parent is dominant_context.box.parent,
                context.in_clutter,
                context.in_article,
                context.in_main,
                context.with_headline,
                has_article_markup,
            )
            for leaf, context, prev_context, prose_share in zip(
                self.leaves, self.places, prev_contexts, self.shares
            )
        ]


@lru_cache(maxsize=4096)
def _hash_to_bitmask(names: tuple[str, ...], width: int) -> int:
    return sum({1 << zlib.crc32(name.encode()) % width for name in names})


def _build_element_contexts(page: Page) -> dict[Element | None, ElementContext]:
    headlines = (leaf for leaf in page.leaves if leaf.element.tag == "h1")
    headline = max(
        headlines, key=lambda leaf: len(leaf.text) - leaf.link_chars, default=None
    )
    ancestors = []
    element = headline and headline.element
    while element := element and element.parent:
        ancestors.append(element)
    headline_container = next(
        (
            node
            for node in ancestors
            if node.tag != "header" and node.chars > len(headline.text)
        ),
        None,
    )
    # A wrapper around the headline and most of the text is not boilerplate, even if its class mentions a sidebar.
    wrappers = {
        node
        for node in ancestors
        if 2 * node.chars > page.elements[0].chars and node.tag in _WRAPPER_TAGS
    }

    contexts: dict[Element | None, ElementContext] = {
        None: ElementContext(0, 0, None, False, False, False, False)
    }
    for element in page.elements:
        tag = element.tag
        parent_context = contexts[element.parent]
        names = () if tag in ("html", "body", "main") else element.names
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(
            names
        )
        is_boilerplate = (
            is_boilerplate
            or not parent_context.in_article
            and (tag == "header" or "header" in names)
        )
        contexts[element] = ElementContext(
            parent_context.path | _hash_to_bitmask((f"<{tag}", *names), PATH_WIDTH),
            parent_context.depth + (tag not in _GROUPING_TAGS),
            parent_context.box if tag in _GROUPING_TAGS else element,
            parent_context.in_clutter or is_boilerplate and element not in wrappers,
            parent_context.in_article
            or tag == "article"
            or not ARTICLE_NAMES.isdisjoint(names),
            parent_context.in_main
            or tag == "main"
            or "main" in names
            or "content" in names,
            parent_context.with_headline or element is headline_container,
        )
    return contexts


def _build_word_vectors(texts: list[str]) -> np.ndarray:
    """Return hashed term frequency vectors: the fraction of each text's words in each hash bucket."""
    words = TokenizedTexts.split(
        pa.array(texts, pa.large_string()), ASCII_LOWERCASE_TABLE
    )
    flat_indices = np.repeat(np.arange(len(texts)) * WORD_WIDTH, words.counts) + (
        words.hashes % WORD_WIDTH
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_WIDTH).reshape(
        -1, WORD_WIDTH
    )
    return counts / np.maximum(words.counts, 1)[:, None]


def extract_leaf_features(outlines: Sequence[PageOutline]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURE_DIM`` features per leaf, concatenated in page order."""
    packed_bits = b"".join(
        (
            context.path << OWN_WIDTH | _hash_to_bitmask((leaf.element.tag,), OWN_WIDTH)
        ).to_bytes((PATH_WIDTH + OWN_WIDTH) // 8)
        for outline in outlines
        for leaf, context in zip(outline.leaves, outline.places)
    )
    path_features = np.unpackbits(np.frombuffer(packed_bits, np.uint8)).reshape(
        -1, PATH_WIDTH + OWN_WIDTH
    )
    word_features = _build_word_vectors(
        [leaf.text for outline in outlines for leaf in outline.leaves]
    )
    numeric_features = np.array(
        [row for outline in outlines for row in outline.figures()], np.float32
    ).reshape(-1, FIGURES)
    return np.hstack([path_features, word_features, numeric_features], dtype=np.float32)
