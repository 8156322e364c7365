"""Weakly supervised and synthetic training data for the block labeller.

Pages whose markup identifies the article are labelled from that markup. Their prose is also inserted into random
layouts, from semantic to anonymous, in which every label is known; these train the network to find an article from
structure and context alone.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Callable, Sequence

from tablewright.llm.bilstm import UNLABELLED
from tablewright.llm.html_blocks import parse_page
from tablewright.llm.html_features import PROSE_TAGS, PageOutline

Example = tuple[PageOutline, list[int]]

# For each page section: its semantic tag, common class names, and typical boilerplate phrases.
_PAGE_SECTIONS = {
    "header": (
        "header",
        "header masthead site-header top",
        "Sign in|Skip to content|Welcome",
    ),
    "menu": (
        "nav",
        "menu nav navbar breadcrumbs links",
        "Home|News|About us|Contact|Next|Previous",
    ),
    "notice": (
        "dialog",
        "cookie-notice consent alert bar",
        "We use cookies to improve this site.|Accept all cookies",
    ),
    "advert": (
        "aside",
        "ad promo sponsored banner slot",
        "Advertisement|Sponsored|Buy now and save|Share this",
    ),
    "sidebar": (
        "aside",
        "sidebar related widget rail",
        "Related articles|Most read|You may also like|Read more",
    ),
    "form": (
        "form",
        "newsletter search signup box",
        "Subscribe to our newsletter|Your email|Search|Submit",
    ),
    "comments": (
        "section",
        "comments discussion replies thread",
        "Comments|Leave a reply|Reply|wrote:|2 days ago",
    ),
    "footer": (
        "footer",
        "footer legal bottom",
        "© All rights reserved.|Privacy policy|Terms of use",
    ),
    "article": (
        "article",
        "post entry-content story article-body content main text",
        "",
    ),
    "wrapper": ("main", "content main container page wrap row", ""),
}
# Article blocks other than paragraphs: (outer template, item template, max items, max words per item).
_SPECIAL_BLOCKS = (
    ("{}", "<h2>{}</h2>", 1, 12),
    ("{}", "<h3>{}</h3>", 1, 8),
    ("{}", "<h4>{}</h4>", 1, 8),
    ("{}", "<div>{}</div>", 1, 100),
    ("{}", "<pre>{}</pre>", 1, 60),
    ("{}", "<blockquote>{}</blockquote>", 1, 80),
    ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 80),
    ("<section>{}</section>", "<p>{}</p>", 2, 80),
    ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1, 20),
    ("<ul>{}</ul>", "<li>{}</li>", 6, 40),
    ("<ol>{}</ol>", "<li>{}</li>", 6, 40),
    ("<dl>{}</dl>", "<dd>{}</dd>", 4, 40),
    ("<table><tr>{}</table>", "<td>{}</td>", 6, 20),
)
# Combinations of markup styles. Each page picks one and samples its section styles from it.
_STYLE_MIXES = (
    "semantic named anonymous",
    "semantic named",
    "semantic",
    "named",
    "anonymous",
    "anonymous",
    "cells",
)
# Prefix that marks article leaves while a layout is parsed. It is a Unicode noncharacter, so normal text never has it.
_SENTINEL_CHAR = "﷐"


def label_by_markup(outline: PageOutline) -> list[int]:
    """Label each leaf 1 (article) or 0 (boilerplate) from markup and prose share, or ``UNLABELLED`` if ambiguous."""
    has_article_markup = outline.marks_article
    labels = []
    for leaf, context, prose_share in zip(
        outline.leaves, outline.places, outline.shares
    ):
        is_prose = leaf.element.tag in PROSE_TAGS and 2 * leaf.link_chars < len(
            leaf.text
        )
        if (
            context.in_clutter
            or has_article_markup
            and not (context.in_article or context.with_headline)
        ):
            labels.append(0)
        elif (
            is_prose
            and (context.in_article or context.with_headline)
            and prose_share > 0.5
        ):
            labels.append(1)
        else:
            labels.append(UNLABELLED)
    return labels


class SyntheticPageGenerator:
    """Generates pages from the given paragraphs. Boilerplate reuses their words so the topic cannot leak the label."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        fallback = [
            phrases.replace("|", " ") for _, _, phrases in _PAGE_SECTIONS.values()
        ]
        self._words = (
            " ".join(paragraphs).replace(_SENTINEL_CHAR, "").split()
            or " ".join(fallback).split()
        )
        self._random = random.Random(seed)
        self._styles: Sequence[str] = ()

    def example(self) -> Example:
        """Generate a page and return its outline with a label for every leaf."""
        page = parse_page(self._page())
        labels = [int(leaf.text.startswith(_SENTINEL_CHAR)) for leaf in page.leaves]
        for leaf in page.leaves:
            leaf.text = leaf.text.replace(_SENTINEL_CHAR, "")
        return PageOutline.of(page), labels

    def _page(self) -> str:
        self._styles = self._random.choice(_STYLE_MIXES).split()
        column = (
            self._some(0.2, "menu", "advert")
            + self._article()
            + self._some(0.25, "advert", "sidebar", "form")
        )
        columns = [
            self._maybe_wrap(column + self._some(0.5, "comments")),
            self._some(0.6, "sidebar"),
        ]
        self._random.shuffle(columns)
        layout = "<table><tr><td>{}<td>{}</table>" if self._chance(0.1) else "{}{}"
        top = self._some(0.75, "header", "menu") + self._some(0.35, "notice", "advert")
        bottom = (
            self._some(0.2, "advert", "form")
            + self._some(0.85, "footer")
            + self._some(0.15, "notice")
        )
        return f"<html><body>{self._maybe_wrap(top + self._maybe_wrap(layout.format(*columns)) + bottom)}"

    def _article(self) -> str:
        paragraph = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        )
        blocks = [paragraph.format(self._prose(5, 150))]
        for _ in range(self._size(1, 16) - 1):
            is_special = self._chance(0.2)
            blocks.append(
                self._special_block(self._prose)
                if is_special
                else paragraph.format(self._prose(1, 200))
            )
            blocks.append(self._some(0.03, "advert", "sidebar", "form"))
        if self._chance(0.15):
            blocks = [
                f"<section>{''.join(blocks[start : start + 5])}</section>"
                for start in range(0, len(blocks), 5)
            ]
        continuation = ""
        if len(blocks) > 2 and self._chance(0.2):
            split_index = self._random.randrange(1, len(blocks) - 1)
            blocks, continuation = blocks[:split_index], self._some(
                0.9, "advert"
            ) + self._wrap("article", "".join(blocks[split_index:]))
        body = "".join(blocks)
        body = (
            f"<div class='{self._any_name()}'>{body}</div>"
            if self._chance(0.25)
            else body
        )
        body += "" if continuation else self._some(0.2, "menu", "footer", "comments")
        headline = self._random.choice(
            ["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", ""]
        ).format(_SENTINEL_CHAR + self._text(2, 14))
        if self._chance(0.15):
            return headline + self._wrap("article", body) + continuation
        headline = f"<header>{headline}</header>" if self._chance(0.15) else headline
        return self._wrap("article", headline + body) + continuation

    def _special_block(self, generate_text: Callable[[int, int], str]) -> str:
        outer, inner, max_items, max_words = self._random.choice(_SPECIAL_BLOCKS)
        return outer.format(
            "".join(
                inner.format(generate_text(1, max_words))
                for _ in range(self._size(1, max_items))
            )
        )

    def _clutter(self, section: str) -> str:
        """Generate boilerplate. It uses every tag that articles use, so the network cannot favour tags over context."""
        tag = self._random.choice(["h2", "h3", "h4"])
        heading = (
            f"<{tag}>{self._wording(section, 4)}</{tag}>" if self._chance(0.6) else ""
        )
        line = self._random.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            self._wording(section, 30)
        )
        line = self._special_block(self._text) if self._chance(0.1) else line
        match section:
            case "menu":
                content = self._links(section, 2)
            case "header":
                content = self._random.choice(
                    [f"<h1>{self._link(section, 2)}</h1>", line]
                ) + self._some(0.5, "menu")
            case "advert":
                content = self._random.choice(
                    [line, self._link(section, 15), f"{line} {self._link(section, 3)}"]
                )
            case "notice" | "form":
                content = line + (
                    f"<input><button>{self._wording(section, 2)}</button>"
                    if self._chance(0.7)
                    else ""
                )
            case "comments":
                content = heading + self._comments() + self._some(0.3, "form")
            case _:
                content = heading + self._random.choice(
                    [self._links(section, 9), line, self._links(section, 4) + line]
                )
        return self._wrap(section, content)

    def _comments(self) -> str:
        outer, item_tag = self._random.choice(
            [("{}", "div"), ("{}", "div"), ("{}", "article"), ("<ol>{}</ol>", "li")]
        )
        template = self._random.choice(
            ["<div>{}</div><p>{}</p>", "<p><b>{}</b> {}</p>", "<h4>{}</h4>{}", "{} {}"]
        )
        template += self._random.choice(["", "<div><a href='#'>Reply</a></div>"])
        texts = (
            template.format(self._wording("comments", 3), self._text(4, 90))
            for _ in range(self._size(1, 8))
        )
        return outer.format(
            "".join(f"<{item_tag}>{text}</{item_tag}>" for text in texts)
        )

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._clutter(section)
            for section in self._random.sample(sections, len(sections))
            if self._chance(probability)
        )

    def _wrap(self, section: str, content: str) -> str:
        tag, class_names, _ = _PAGE_SECTIONS[section]
        style = self._random.choice(self._styles)
        if style == "cells":
            return f"<table><tr><td>{content}</td></tr></table>"
        if style == "semantic" and section != "comments":
            return f"<{tag}>{content}</{tag}>"
        class_name = (
            self._any_name()
            if style == "anonymous"
            else self._random.choice(class_names.split())
        )
        tag = "section" if self._chance(0.15) else "div"
        return f"<{tag} class='{class_name}'>{content}</{tag}>"

    def _maybe_wrap(self, content: str) -> str:
        return self._wrap("wrapper", content) if self._chance(0.35) else content

    def _any_name(self) -> str:
        return (
            "".join(self._random.choices(string.ascii_lowercase, k=5))
            if self._chance(0.7)
            else ""
        )

    def _links(self, section: str, max_words: int) -> str:
        templates = [("<ul>{}</ul>", "<li>{}")] * 2 + [
            ("<div>{}</div>", "{} | "),
            ("{}", "<p>{}</p>"),
        ]
        outer, inner = self._random.choice(templates)
        return outer.format(
            "".join(
                inner.format(self._link(section, max_words))
                for _ in range(self._size(2, 9))
            )
        )

    def _link(self, section: str, max_words: int) -> str:
        return f"<a href='/'>{self._wording(section, max_words)}</a>"

    def _wording(self, section: str, max_words: int) -> str:
        boilerplate = self._random.choice(_PAGE_SECTIONS[section][2].split("|"))
        sampled_text = self._text(1 + max_words // 5, max_words)
        return self._random.choice(
            [boilerplate, sampled_text, sampled_text, f"{sampled_text} {boilerplate}"]
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        link = (
            f" <a href='/'>{self._text(1, 4)}</a> {self._text(1, max_words)}"
            if self._chance(0.15)
            else ""
        )
        return _SENTINEL_CHAR + self._text(min_words, max_words) + link

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        text = html.escape(
            " ".join(self._words[start : start + self._size(min_words, max_words)])
        )
        return text + "." if max_words >= 30 and self._chance(0.8) else text

    def _size(self, min_size: int, max_size: int) -> int:
        """Sample a log-uniform size, to mimic the lengths of real paragraphs and lists."""
        return int(min_size * ((max_size + 1) / min_size) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
