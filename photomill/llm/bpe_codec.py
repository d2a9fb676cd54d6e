"""A byte-level BPE codec that supports exact concatenation of separately encoded texts."""

import json
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# The ByteLevel pre-tokenizer regex. The group lets the engine try its alternatives in one step.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Whether the pattern splits at a position depends on at most four characters on either side.
_SPLIT_CONTEXT_BYTES = 16

# Above this length, a whitespace run can overflow the stack of tiktoken's regex engine.
_MAX_FAST_PATH_CHARS = 1 << 18

_INITIAL_WINDOW_TOKENS = 32


class ByteBpe:
    """Encoder and decoder that matches the `tokenizers` library for a byte-level BPE definition.

    Merges run in tiktoken, which is nine times as fast. Use `require_supported` to check that
    both libraries produce the same tokens for a definition.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        char_to_byte = _build_char_to_byte_map()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        id_to_bytes = {i: token for token, i in ranks.items()}
        id_to_bytes |= {i: token.encode() for token, i in special_tokens.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )
        self._lengths = np.array(
            [len(id_to_bytes.get(i, b"")) for i in range(len(self._spellings))]
        )
        self._guard = _SPLIT_CONTEXT_BYTES + max(
            (len(s.encode()) for s in special_tokens), default=0
        )
        self._quick = tiktoken.Encoding(
            "byte-bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, recognising special tokens but not adding any."""
        if len(text) > _MAX_FAST_PATH_CHARS:
            return np.array(
                self._library.encode(text, add_special_tokens=False).ids, np.int32
            )
        return self._quick.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        return self._spell(ids[(ids >= 0) & (ids < len(self._lengths))]).decode(
            errors="replace"
        )

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of a text's consecutive parts with a pairwise tree reduction."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self.join(
            self.concatenate(parts[:middle]), self.concatenate(parts[middle:])
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Join two token id sequences exactly as if their texts had been encoded together.

        A window around the boundary is re-encoded and doubled until, on each side, it either
        shares a token with that side or covers all of it. Splicing at shared tokens is exact for
        two reasons. First, they are too far from any split point for pre-tokenization to be
        affected. Second, a word's tokens are correct if every adjacent pair is, and each pair was
        already correct in its source sequence.
        """
        window_radius = _INITIAL_WINDOW_TOKENS
        while True:
            start = self._character_start(
                left, max(len(left) - window_radius, 0), step=-1
            )
            stop = self._character_start(right, min(window_radius, len(right)), step=1)
            tail, head = left[start:], right[:stop]
            window = self.encode((self._spell(tail) + self._spell(head)).decode())
            left_match = self._shared_token(tail, window) if start else (0, 0)
            right_match = (
                self._shared_token(head[::-1], window[::-1])
                if stop < len(right)
                else (0, 0)
            )
            if left_match and right_match:
                middle = window[left_match[1] : len(window) - right_match[1]]
                return np.concatenate(
                    [
                        left[: start + left_match[0]],
                        middle,
                        right[stop - right_match[0] :],
                    ]
                )
            window_radius *= 2

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _spell(self, ids: np.ndarray) -> bytes:
        _, offsets, data = self._spellings.take(ids).buffers()
        return data[: int(np.frombuffer(offsets, np.int32)[len(ids)])].to_pybytes()

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest token index in direction `step` on a UTF-8 character boundary."""
        while (
            index < len(ids) and self._spellings[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return index

    def _shared_token(
        self, side: np.ndarray, window: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the indices of the first token with the same id and byte span in both sequences.

        The token must be at least `_guard` bytes from both ends of `side`.
        """
        side_ends = self._lengths[side].cumsum()
        window_ends = self._lengths[window].cumsum()
        ends, i, j = np.intersect1d(
            side_ends, window_ends, assume_unique=True, return_indices=True
        )
        margin = np.minimum(ends - self._lengths[side[i]], side_ends[-1] - ends)
        matches = np.flatnonzero((side[i] == window[j]) & (margin >= self._guard))
        return (i[matches[0]], j[matches[0]]) if len(matches) else None


@lru_cache(maxsize=2)
def codec_for(definition: str) -> ByteBpe:
    """Return the codec for a tokenizer definition, cached per process."""
    return ByteBpe(definition)


@lru_cache(maxsize=2)
def require_supported(definition: str) -> None:
    """Raise ValueError if `ByteBpe` could differ from `tokenizers` for this definition."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type")
        == (config["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
    )
    if not is_plain_bpe:
        raise ValueError("Only a plain byte-level BPE tokenizer is supported")

    special_tokens = [token["content"] for token in added_tokens]
    suffixes = {token[i:] for token in special_tokens for i in range(1, len(token))}
    if any(
        a.startswith(b) or b.startswith(a)
        for a in special_tokens
        for b in suffixes | {*special_tokens} - {a}
    ):
        raise ValueError("Special tokens that can overlap each other are not supported")

    merged_tokens = [
        "".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
    ]
    ids = [model["vocab"][t] for t in merged_tokens]
    reference_model = Tokenizer.from_str(definition).model
    has_valid_ranks = (
        ids == sorted(set(ids))
        and model["vocab"].keys() - {*special_tokens}
        == {*merged_tokens, *map(chr, _build_char_to_byte_map())}
        and all(len(reference_model.tokenize(token)) == 1 for token in merged_tokens)
    )
    if not has_valid_ranks:
        raise ValueError(
            "Each token must be what its own bytes merge to, with ids in merge order"
        )


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Unprintable bytes use code points from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted({*range(0x100)} - {*printable})
    return dict(zip(printable, printable)) | dict(enumerate(unprintable, 0x100))
