"""Parse HTML into leaf text blocks, each with its enclosing element.

The parser makes a single linear pass and accepts any input. It recovers from common cases of
unclosed and unmatched tags the way browsers do.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape

# Elements whose content is never rendered as body text.
_NON_RENDERED_TAGS = "script|style|title|noscript|template|textarea|iframe|svg"

_BLOCK_LEVEL_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section select summary table tbody td tfoot th thead tr ul".split()
)

# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "button": set(),
    "select": set(),
}

# Tags, and keywords in a class, id or role attribute, used to classify an element.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|({_NON_RENDERED_TAGS})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    rf"|[!?/][^>]*+(?:>|\Z))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_PATTERN = re.compile(r"(?i)\shidden(?:[\s=]|$)|display\s*:\s*none")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}+;?")


class Role(Enum):
    """The semantic role of an element, inferred from its markup. `FURNITURE` means boilerplate."""

    PLAIN = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, its non-link character count and whether it contains an h1 or main."""

    tag: str
    role: Role
    parent: "Element | None"
    depth: int
    n_chars: int = 0
    has_headline: bool = False


@dataclass(slots=True)
class Block:
    """A text block. `climb` counts the enclosing elements closed since the previous block."""

    text: str
    element: Element
    link_share: float
    climb: int

    @property
    def n_chars(self) -> int:
        return round(len(self.text) * (1 - self.link_share))


class Page:
    """A parsed page, with `blocks` in document order and `elements` in pre-order."""

    def __init__(self, html: str):
        self.elements = [Element("body", Role.PLAIN, None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._lowest = 0

        offset = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                self._text(html[offset : match.start()])
            offset = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag:
                self._tag(tag.lower(), bool(is_end_tag), attributes)
        self._text(html[offset:])
        self._finish_block()
        for element in self.elements[:0:-1]:
            element.parent.n_chars += element.n_chars
            element.parent.has_headline |= element.has_headline

    def _text(self, text: str) -> None:
        self._pieces.append(text)
        self._linked += self._in_link * len(text)

    def _tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS or tag == "hr":
            if self._pieces:
                self._finish_block()
            if is_end_tag:
                self._close(tag)
            elif tag != "hr":
                self._start(tag, attributes)
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")

    def _start(self, tag: str, attributes: str) -> None:
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
            self._close(self._current.tag)
        self._current = Element(
            tag,
            _classify_element(tag, attributes),
            self._current,
            self._current.depth + 1,
        )
        self._current.has_headline = tag in ("h1", "main")
        self._open[tag] += 1
        self.elements.append(self._current)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
        self._lowest = min(self._lowest, self._current.depth)
        self._in_link = False

    def _finish_block(self) -> None:
        raw = "".join(self._pieces)
        decoded = (
            unescape(_OVERLONG_CHARREF_PATTERN.sub("�", raw)) if "&" in raw else raw
        )
        text = b" ".join(decoded.encode().split()).decode()
        if text and not text.isspace():
            prev_depth = self.blocks[-1].element.depth if self.blocks else 0
            block = Block(
                text, self._current, self._linked / len(raw), prev_depth - self._lowest
            )
            self.blocks.append(block)
            self._current.n_chars += block.n_chars
            self._lowest = self._current.depth
        self._pieces, self._linked = [], 0


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> Role:
    attribute_values = " ".join(_SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes))
    tokens = {
        token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_values)
    }
    if (
        tag in _BOILERPLATE_TAGS
        or tokens & _BOILERPLATE_KEYWORDS
        or _HIDDEN_PATTERN.search(attributes)
    ):
        return Role.FURNITURE
    if tag == "header" or "header" in tokens:
        return Role.HEADER
    return (
        Role.MAIN
        if tag in ("article", "main") or tokens & _MAIN_CONTENT_KEYWORDS
        else Role.PLAIN
    )
