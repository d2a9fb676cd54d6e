"""Extract tag-path, layout and hashed bag-of-words features for the block labeller."""

from collections import Counter
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from photomill.llm.html_blocks import Element, Page, Role

_WORD_BUCKETS = 64

# Semantically similar tags share a feature index.
_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table",
    "td th caption",
    "blockquote",
    "pre",
    "figure figcaption",
    "div section center",
)
_TAG_BIT = {tag: 1 << i for i, group in enumerate(_TAG_GROUPS) for tag in group.split()}

# A path bitmask has a bit for each tag group on the path, one for its leaf tag, and these flags.
IN_MAIN, IN_FURNITURE, OUTSIDE_MAIN = (1 << 2 * len(_TAG_GROUPS) + i for i in range(3))
_PATH_BITS = 2 * len(_TAG_GROUPS) + 3
_N_NUMERIC_FEATURES = 8

N_FEATURES = _PATH_BITS + _N_NUMERIC_FEATURES + _WORD_BUCKETS

# Elements that group paragraphs, as opposed to those that format them.
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a feature matrix with one row per block, in page order."""
    paths = np.array(
        [path for page in pages for path in encode_tag_paths(page)], np.int64
    )
    numeric_features = np.array(
        [row for page in pages for row in _extract_numeric_features(page)], np.float32
    )
    feature_groups = [
        paths[:, None] >> np.arange(_PATH_BITS) & 1,
        numeric_features.reshape(-1, _N_NUMERIC_FEATURES),
        _extract_hashed_word_features(
            [block.text for page in pages for block in page.blocks]
        ),
    ]
    return np.concatenate(feature_groups, axis=1, dtype=np.float32, casting="unsafe")


def encode_tag_paths(page: Page) -> list[int]:
    """Encode each block's tag path from the root as a bitmask."""
    root, *descendants = page.elements
    paths = {root: 0}
    for element in descendants:
        parent_path = paths[element.parent]
        paths[element] = (
            parent_path
            | _TAG_BIT.get(element.tag, 0)
            | _get_region_flags(element, parent_path, root)
        )
    leaf_paths = [
        paths[block.element] | _TAG_BIT.get(block.element.tag, 0) << len(_TAG_GROUPS)
        for block in page.blocks
    ]
    has_main = any(map(is_marked_main, leaf_paths))
    return [
        path | OUTSIDE_MAIN if has_main and not path & IN_MAIN else path
        for path in leaf_paths
    ]


def is_marked_main(path: int) -> bool:
    """Return whether the markup alone identifies a block as main text."""
    return path & (IN_MAIN | IN_FURNITURE) == IN_MAIN


def _get_region_flags(element: Element, parent_path: int, root: Element) -> int:
    if (
        element.role is Role.PLAIN
        or element.role is Role.HEADER
        and parent_path & IN_MAIN
    ):
        return 0
    if element.role is Role.MAIN:
        return IN_MAIN
    # A form or a "with-sidebar" wrapper around the whole article does not make it boilerplate.
    wraps_article = element.has_headline and 2 * element.n_chars > root.n_chars
    return 0 if wraps_article and element.role is Role.FURNITURE else IN_FURNITURE


def _extract_numeric_features(page: Page) -> list[tuple]:
    root, *descendants = page.elements
    nearest_container = {root: root}
    for element in descendants:
        nearest_container[element] = (
            element
            if element.tag in _CONTAINER_TAGS
            else nearest_container[element.parent]
        )
    # Treat a single-block container as a paragraph and use its parent's container instead.
    containers = [
        nearest_container[
            (
                e.parent
                if (e := block.element).parent and e.n_chars == block.n_chars
                else e
            )
        ]
        for block in page.blocks
    ]
    char_counts = Counter()
    for container, block in zip(containers, page.blocks):
        char_counts[container] += block.n_chars
    max_chars = max([1, *char_counts.values()])
    return [
        (
            len(block.text).bit_length() / 4 - 1.5,
            block.link_share,
            block.text[-1] in ".!?…。",
            char_counts[container] / max_chars,
            container.has_headline,
            container is prev_container,
            container is root,
            min(block.climb, 4) / 2,
        )
        for block, container, prev_container in zip(
            page.blocks, containers, [None, *containers]
        )
    ]


def _extract_hashed_word_features(texts: list[str]) -> np.ndarray:
    """Return the fraction of each block's words in each hash bucket."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    n_words = words.value_lengths().to_numpy()
    row_offsets = np.repeat(np.arange(len(texts)) * _WORD_BUCKETS, n_words)
    flat_indices = row_offsets + (hashes % _WORD_BUCKETS)[encoded.indices.to_numpy()]
    counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return counts / n_words[:, None]
