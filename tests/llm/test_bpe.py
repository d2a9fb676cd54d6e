"""Test BPE encoding and decoding against the tokenizers library."""

import os
import sys
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from photomill.llm import queries
from photomill.llm.bpe import (
    DEFAULT_TOKENIZER,
    decode_tokens,
    encode_documents,
    split_text_recursively,
    load_tokenizer,
)
from photomill.llm.bpe_codec import codec_for
from tests.llm.support import documents, edge_case_rows, prose
from tests.support.compare import stored_rows

FRAGMENTS = [
    *"a1'.=\n\t 漢🙂é",
    "'ll",
    "'s",
    " the",
    "ing",
    "\n\n",
    "\u00a0",
    "<|endoftext|>",
    "<|",
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 301]))
TEXTS = st.lists(RUNS, min_size=10, max_size=200).map(
    lambda runs: "".join(s * n for s, n in runs)
)


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(text=TEXTS, piece_bytes=st.sampled_from([4, 37, 300]))
@settings(max_examples=120, deadline=None, database=None)
def test_chunk_boundaries_do_not_affect_encoding(
    definition, library, text, piece_bytes
):
    codec = codec_for(definition)
    ids = codec.concatenate(
        [codec.encode(chunk) for chunk in split_text_recursively(text, piece_bytes)]
    )
    assert ids.tolist() == encode_token_ids(library, text)
    assert codec.decode(ids) == text


@pytest.mark.parametrize(
    "text",
    ["a" * 100_001, "\n" * 600_003 + "x", prose(0, 20_000).replace(" ", "")],
    ids=["one letter", "white space", "one word"],
)
def test_encodes_text_without_word_boundaries(definition, library, text):
    codec = codec_for(definition)
    ids = codec.concatenate(
        [codec.encode(chunk) for chunk in split_text_recursively(text, 1 << 15)]
    )
    assert ids.tolist() == encode_token_ids(library, text)


def test_joining_prose_chunks_reencodes_only_a_small_window(definition, monkeypatch):
    codec, window_sizes = codec_for(definition), []
    left, right = map(codec.encode, split_text_recursively(prose(1, 5000), 30_000))
    encode = codec.encode
    monkeypatch.setattr(
        codec, "encode", lambda text: window_sizes.append(len(text)) or encode(text)
    )
    codec.join(left, right)
    assert sum(window_sizes) < 1500


def test_pretokenization_matches_reference_for_all_characters(definition, library):
    # The skipped Unicode planes are empty. A contraction reveals the preceding character's class.
    codepoints = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    batches = (codepoints[i : i + 999] for i in range(0, len(codepoints), 999))
    texts = ["".join(f"{chr(c)}'s" for c in batch) for batch in batches]
    texts += [f"\n\n{chr(c)}\n\n{chr(c)}a" for c in codepoints if chr(c).isspace()]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, encoding in zip(texts, expected):
        assert codec_for(definition).encode(text).tolist() == encoding.ids


def test_edge_case_rows_round_trip_in_small_chunks(spark, library):
    tokenizer = load_tokenizer(spark)
    docs = documents(spark, edge_case_rows())
    encoded = encode_documents(docs, tokenizer, piece_bytes=100)
    assert encoded.columns == [*docs.columns, "token_ids"]
    rows = encoded.select(
        "doc_id", "token_ids", decode_tokens("token_ids", tokenizer)
    ).collect()
    expected = Counter(
        (i, *encode_token_ids(library, text), text or "")
        for i, text in edge_case_rows()
    )
    assert Counter((i, *ids, decoded) for i, ids, decoded in rows) == expected
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_decoding_invalid_and_unknown_ids_matches_reference(spark, library):
    id_lists = [
        encode_token_ids(library, "a🙂")[:-1],
        encode_token_ids(library, "漢")[1:],
        [50256, 99_999, 11],
        [],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    decoded = [
        row[0]
        for row in df.select(decode_tokens("ids", load_tokenizer(spark))).collect()
    ]
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", ""]


def test_sample_corpus_round_trip_matches_reference(spark, sample_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = encode_token_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    expected = [
        (r["doc_id"], *compute_digests(r["text"]))
        for r in stored_rows(sample_dir, "documents")
    ]
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
