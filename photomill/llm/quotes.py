"""Parse a message into its unquoted text and the passages at each quote level."""

import re
from itertools import groupby

from xxhash import xxh3_64_intdigest

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*+")
_ATTRIBUTION_PATTERN = re.compile(
    r"(?i)\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,100}:\s*$"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|[。！？]")
_WORD_PATTERN = re.compile(r"\w+")


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the text without quotes, and the level, hash and length of each distinct passage.

    A line's level is its number of leading ``>`` markers, so unquoted passages have level 0. An
    attribution line such as "Ann wrote:" that introduces a deeper level is removed with the quote.
    Passages are sentences, split both per line and per paragraph, and normalised to case-folded
    words. A quote therefore still matches if it is truncated, rewrapped or spaced differently.
    """
    lines = _strip_attributions(_parse_quote_levels(text))
    passages, unquoted_parts = set(), []
    for level, run in groupby(lines, key=lambda line: line[0]):
        bodies = [body for _, body in run]
        passages.update((level, passage) for passage in _extract_passages(bodies))
        if level == 0:
            unquoted_parts.append("\n".join(bodies))
    if any(level for level, _ in lines):
        text = "\n\n".join(
            part.strip("\r\n") for part in unquoted_parts if part.strip()
        )
    return text, [
        (level, xxh3_64_intdigest(p.encode()) >> 1, len(p))
        for level, p in passages
        if p
    ]


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's level and body. In unquoted fenced code, ``>`` is not a quote marker."""
    lines, in_code_block = [], False
    for line in text.split("\n"):
        prefix = "" if in_code_block else _QUOTE_PREFIX_PATTERN.match(line)[0]
        lines.append((prefix.count(">"), line[len(prefix) :]))
        in_code_block ^= line.startswith("```") and line.count("```") == 1
    return lines


def _strip_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    filtered_lines, next_level = [], 0
    for level, body in reversed(lines):
        if not (level < next_level and _ATTRIBUTION_PATTERN.search(body)):
            filtered_lines.append((level, body))
        if body.strip():
            next_level = level
    return filtered_lines[::-1]


def _extract_passages(lines: list[str]) -> set[str]:
    paragraphs = (
        " ".join(run) for _, run in groupby(lines, key=lambda line: not line.strip())
    )
    sentences = {
        s for text in {*lines, *paragraphs} for s in _SENTENCE_END_PATTERN.split(text)
    }
    return {
        " ".join(_WORD_PATTERN.findall(sentence.casefold())) for sentence in sentences
    }
