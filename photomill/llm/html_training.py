"""Generate weakly supervised training sequences for the block labeller from unlabelled pages.

Labels come from semantic markup: main text is inside an article and outside any boilerplate. To
generalise to other pages, the sampled text is also rendered in synthetic layouts, and each labelled
page is augmented with a copy stripped of semantic tags and attributes. Finally, pages of randomly
arranged blocks train the model to prioritise markup, when present, over a block's appearance.
"""

import random
import re
from collections.abc import Iterator, Sequence
from functools import partial
from html import escape

import numpy as np

from photomill.llm.html_blocks import Page
from photomill.llm.html_features import is_marked_main, encode_tag_paths

# Augmentations that strip semantic markup: replace structural tags with divs or layout tables,
# replace only the article's tags with divs, or remove the article's container entirely.
_STRUCTURAL_TAG_PATTERN = re.compile(
    r"(?i)<(/?)(?:article|aside|div|footer|header|main|nav|section)\b[^<>]*>"
)
_ARTICLE_TAG_PATTERN = re.compile(r"(?i)<(/?)(?:article|main)\b[^<>]*>")
_MARKUP_AUGMENTATIONS = (
    partial(_STRUCTURAL_TAG_PATTERN.sub, r"<\1div>"),
    partial(
        _STRUCTURAL_TAG_PATTERN.sub,
        lambda match: "</table>" if match[1] else "<table><tr><td>",
    ),
    partial(_ARTICLE_TAG_PATTERN.sub, r"<\1div>"),
    partial(_ARTICLE_TAG_PATTERN.sub, "<hr>"),
)

# Phrases typical of notices and adverts.
_BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience. Accept all",
    "Advertisement",
    "Sponsored: buy now and save",
    "Subscribe to our newsletter",
    "Share this article",
    "Sign in or register",
    "© All rights reserved. Privacy policy. Terms of use.",
)


def generate_labelled_pages(
    sample: Sequence[str], n_layouts: int, seed: int
) -> Iterator[tuple[Page, np.ndarray]]:
    """Yield ``(page, labels)`` pairs, where each label indicates whether a block is main text."""
    words = [
        word
        for html in sample
        for block in Page(html).blocks
        for word in block.text.split()
    ]
    rng = random.Random(seed)
    generator = _LayoutGenerator(words or " ".join(_BOILERPLATE_PHRASES).split(), rng)
    for html in [*sample, *(generator.page() for _ in range(n_layouts))]:
        if (labels := _labels_from_markup(page := Page(html))).any():
            yield page, labels
            augmented = Page(rng.choices(_MARKUP_AUGMENTATIONS, [4, 1, 1, 1])[0](html))
            if len(augmented.blocks) == len(labels):
                yield augmented, labels
    for _ in range(n_layouts):
        yield (page := Page(generator.jumble())), _labels_from_markup(page)


def _labels_from_markup(page: Page) -> np.ndarray:
    return np.array([is_marked_main(path) for path in encode_tag_paths(page)])


class _LayoutGenerator:
    """Generate random pages with semantic markup, filled with spans of the given words."""

    def __init__(self, words: list[str], rng: random.Random):
        self._words, self._rng = words, rng

    def page(self) -> str:
        article = self._article()
        comments = self._maybe(0.5, self._comments)
        if self._rng.random() < 0.3:
            article, comments = article + comments, ""
        before = [self._maybe(0.3, self._notice), self._maybe(0.6, self._header)]
        before += [self._maybe(0.7, self._menu), self._maybe(0.4, self._advert)]
        content = (
            self._maybe(0.2, self._sidebar) + f"<article>{article}</article>{comments}"
        )
        content += self._maybe(0.5, self._sidebar) + self._maybe(0.2, self._advert)
        after = [self._maybe(0.3, self._form), self._maybe(0.8, self._footer)]
        after += [self._maybe(0.2, self._notice)]
        if self._rng.random() < 0.2:
            standalone_content = self._rng.choice(
                [self._article(), self._paragraph(), self._text(1, 99)]
            )
            return f"<article>{standalone_content}</article>"
        return self._wrapped("".join([*before, self._wrapped(content), *after]))

    def jumble(self) -> str:
        """Generate a page where any block type can be in the article, boilerplate or neither."""

        def generate_fragment() -> str:
            generators = [
                self._paragraph,
                self._inset,
                self._headline,
                lambda: self._paragraph("div"),
            ]
            html = self._several(3, self._rng.choices(generators, [5, 2, 1, 2])[0])
            boilerplate = [
                f"<aside>{html}</aside>",
                f"<footer>{self._text(1, 30)}</footer>",
            ]
            unwrapped = self._rng.choice([self._text(1, 60), self._link(8)]) + "<hr>"
            return self._rng.choices([html, unwrapped, *boilerplate], [5, 1, 1, 1])[0]

        before, after = (self._maybe(0.6, generate_fragment) for _ in range(2))
        article = (
            self._several(6, generate_fragment)
            + self._paragraph()
            + generate_fragment()
        )
        return f"{before}<article>{article}</article>{after}"

    def _headline(self) -> str:
        tag = self._rng.choice(["h1", "h2"])
        return f"<{tag}>{self._text(1, 14)}</{tag}>"

    def _article(self) -> str:
        headline = self._rng.choices(
            ["<h1>{}</h1>", "<header><h1>{}</h1></header>", ""], [7, 1, 2]
        )
        tag = self._rng.choices(["p", "div"], [9, 1])[0]
        parts = [headline[0].format(self._text(1, 14))]
        for _ in range(self._rng.randint(1, 10)):
            parts += [self._paragraph(tag), self._maybe(0.25, self._inset)]
            parts += [self._maybe(0.04, self._advert)]
        return "".join(parts) + self._maybe(0.15, self._menu)

    def _inset(self) -> str:
        return self._rng.choice(
            [
                f"<h2>{self._text(1, 8)}</h2>{self._paragraph()}",
                f"<section>{self._headline()}{self._several(3, self._paragraph)}</section>",
                f"<ul>{self._several(4, lambda: f'<li>{self._text(1, 25)}</li>')}</ul>",
                f"<blockquote>{self._paragraph()}</blockquote>",
                f"<pre>{self._text(3, 40)}</pre>",
                f"<table><tr>{self._several(4, lambda: f'<td>{self._text(1, 8)}')}</table>",
            ]
        )

    def _comments(self) -> str:
        def generate_comment() -> str:
            author = self._maybe(0.8, lambda: f"<div>{self._text(1, 4)}</div>")
            reply = self._maybe(0.4, lambda: '<a href="#">Reply</a>')
            return f"<div>{author}<p>{self._text(3, 60)}.</p>{reply}</div>"

        heading = self._maybe(0.6, lambda: "<h3>Comments</h3>")
        return f'<section id="comments">{heading}{self._several(4, generate_comment)}</section>'

    def _sidebar(self) -> str:
        description = self._maybe(0.4, lambda: f"<p>{self._text(4, 35)}.</p>")
        return (
            f"<aside><h3>{self._text(1, 3)}</h3>{description}{self._links(9)}</aside>"
        )

    def _header(self) -> str:
        tag = self._rng.choice(["div", "div", "p", "h1"])
        return f"<header><{tag}>{self._text(1, 5)}</{tag}>{self._maybe(0.5, self._menu)}</header>"

    def _footer(self) -> str:
        line = self._rng.choice(["© {}", "<p>© {}</p>", "<p>{}</p>"]).format(
            self._text(2, 20)
        )
        return f"<footer>{self._maybe(0.4, self._menu)}{line}</footer>"

    def _menu(self) -> str:
        return f"<nav>{self._links(2)}</nav>"

    def _form(self) -> str:
        return f"<form><p>{self._text(2, 15)}</p><input><button>{self._text(1, 2)}</button></form>"

    def _notice(self) -> str:
        extra_text = self._maybe(0.5, lambda: self._text(2, 25))
        return f'<div class="notice"><p>{self._rng.choice(_BOILERPLATE_PHRASES)} {extra_text}</p></div>'

    def _advert(self) -> str:
        phrase = self._rng.choice(_BOILERPLATE_PHRASES)
        text = self._rng.choice([self._text(2, 20), self._link(10), phrase])
        return f'<div class="ad">{text}</div>'

    def _links(self, max_words: int) -> str:
        if self._rng.random() < 0.3:
            return self._several(6, lambda: f"{self._link(max_words)} | ")
        return (
            f"<ul>{self._several(5, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        )

    def _paragraph(self, tag: str = "p") -> str:
        link = self._maybe(0.2, lambda: " " + self._link(4))
        text = self._text(*self._rng.choices([(1, 12), (12, 160)], [1, 4])[0])
        return f"<{tag}>{text}{link}{self._maybe(0.8, lambda: '.')}</{tag}>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._rng.random())
        start = self._rng.randrange(len(self._words))
        return escape(
            " ".join(
                self._words[(start + i) % len(self._words)] for i in range(n_words)
            )
        )

    def _wrapped(self, html: str) -> str:
        return f"<div>{html}</div>" if self._rng.random() < 0.4 else html

    def _maybe(self, probability: float, generate) -> str:
        return generate() if self._rng.random() < probability else ""

    def _several(self, max_count: int, generate) -> str:
        return "".join(generate() for _ in range(self._rng.randint(1, max_count)))
