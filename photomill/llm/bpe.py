"""Encode and decode documents with a byte-level BPE tokenizer.

Short texts are encoded without a shuffle. Long texts are recursively halved into small pieces,
regardless of token boundaries. The pieces are encoded in separate tasks and merged pairwise in a
tree, which only requires re-encoding a small window around each piece boundary.
"""

import os
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from photomill.cluster import ship_package
from photomill.llm.batches import slices_by_size
from photomill.llm.bpe_codec import ByteBpe, codec_for, require_supported
from photomill.llm.staging import MAX_BROADCAST_BYTES, stage, compute_num_tasks
from photomill.llm.text import null_to_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_BYTES = 1 << 15

_BYTES_PER_TASK = 8 << 20
_SLICE_SIZE = 1 << 20


class OutputColumn(NamedTuple):
    """An output column computed from a text's token ids in the task that encoded it."""

    type: pa.DataType
    make: Callable[[ByteBpe, np.ndarray], Any]


TOKEN_IDS = OutputColumn(pa.list_(pa.int32()), lambda codec, ids: ids)
N_TOKENS = OutputColumn(pa.int64(), lambda codec, ids: len(ids))
DECODED = OutputColumn(pa.string(), ByteBpe.decode)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and validate a `tokenizers` JSON file, then broadcast it to the executors.

    Defaults to `DEFAULT_TOKENIZER` in the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{file} has over {MAX_BROADCAST_BYTES} bytes, too many to broadcast"
        )
    definition = file.read_text(encoding="utf-8")
    require_supported(definition)
    ship_package(spark)
    return spark.sparkContext.broadcast(definition)


def encode_documents(
    docs: DataFrame,
    tokenizer: Broadcast,
    outputs: Mapping[str, OutputColumn] | None = None,
    *,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Tokenize each row's full text and add ``token_ids``, or the `outputs` derived from them.

    `piece_bytes` does not affect the result. Null or empty text produces no tokens. Document ids
    are not used, so they may be null or duplicated.
    """
    if piece_bytes < 4:
        raise ValueError(
            f"A piece must have room for any character, got {piece_bytes} bytes"
        )
    outputs = outputs or {"token_ids": TOKEN_IDS}
    encode_udf, concat_udf = (
        _make_outputs_udf(tokenizer, fn, outputs) for fn in (_encode, _concatenate)
    )
    rows = docs.select(
        struct("*").alias("row"), octet_length(null_to_empty("text")).alias("size")
    )
    short_docs = rows.where(col("size") <= piece_bytes)
    long_docs = _with_encoded_parts(
        rows.where(col("size") > piece_bytes), tokenizer, piece_bytes
    )
    encoded = short_docs.select(
        "row", encode_udf(_sanitize_utf8("row.text")).alias("made")
    ).union(long_docs.select("row", concat_udf("parts")))
    row = col("row")
    for name in outputs:
        row = row.withField(name, col("made")[name])
    return encoded.select(row.alias("row")).select("row.*")


def decode_tokens(token_ids: Column | str, tokenizer: Broadcast) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    return _make_tokenizer_udf(tokenizer, pa.string(), _decode)(token_ids)


def split_text_recursively(text: str, piece_bytes: int) -> list[str]:
    """Recursively halve `text` until every piece is at most `piece_bytes` bytes."""
    if len(text) <= piece_bytes and len(text.encode()) <= piece_bytes:
        return [text]
    middle = len(text) // 2
    return split_text_recursively(text[:middle], piece_bytes) + split_text_recursively(
        text[middle:], piece_bytes
    )


def _with_encoded_parts(
    rows: DataFrame, tokenizer: Broadcast, piece_bytes: int
) -> DataFrame:
    """Encode each text's pieces across tasks and add their token ids, in order, as ``parts``."""
    rows = stage(rows.withColumn("row_id", monotonically_increasing_id()), "long-texts")
    n_bytes = rows.agg(F.sum("size")).first()[0] or 0

    @arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        text_pieces = [
            split_text_recursively(text.as_py(), piece_bytes) for text in texts
        ]
        return pa.array(text_pieces, pa.list_(pa.string()))

    pieces = rows.select(
        "row_id",
        posexplode_outer(split_texts(_sanitize_utf8("row.text"))).alias("no", "text"),
    )
    pieces = pieces.repartition(
        compute_num_tasks(rows.sparkSession, n_bytes, _BYTES_PER_TASK)
    )
    ids = _make_outputs_udf(tokenizer, _encode, {"ids": TOKEN_IDS})("text")[
        "ids"
    ].alias("ids")
    parts = pieces.select("row_id", struct("no", ids).alias("part"))
    parts = parts.groupBy("row_id").agg(
        sort_array(collect_list("part"))["ids"].alias("parts")
    )
    return rows.join(parts, "row_id")


def _sanitize_utf8(text: str) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _make_outputs_udf(
    tokenizer: Broadcast, ids_of: Callable, outputs: Mapping[str, OutputColumn]
) -> Callable:
    result_type = pa.struct({name: output.type for name, output in outputs.items()})
    return _make_tokenizer_udf(
        tokenizer, result_type, partial(_make_outputs, ids_of, outputs)
    )


def _make_tokenizer_udf(
    tokenizer: Broadcast, result_type: pa.DataType, batch_fn: Callable
) -> Callable:
    @arrow_udf(from_arrow_type(result_type))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(tokenizer.value)
        for batch in batches:
            for row_slice in slices_by_size(batch, _SLICE_SIZE):
                yield batch_fn(codec, batch[row_slice])

    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    return process_batches.asNondeterministic()


def _make_outputs(
    ids_of: Callable,
    outputs: Mapping[str, OutputColumn],
    codec: ByteBpe,
    values: pa.Array,
) -> pa.Array:
    rows = [ids_of(codec, value) for value in values]
    columns = [
        pa.array([o.make(codec, ids) for ids in rows], o.type) for o in outputs.values()
    ]
    return pa.StructArray.from_arrays(columns, list(outputs))


def _encode(codec: ByteBpe, text: pa.Scalar) -> np.ndarray:
    return codec.encode(text.as_py())


def _concatenate(codec: ByteBpe, parts: pa.Scalar) -> np.ndarray:
    return codec.concatenate([part.values.to_numpy() for part in parts])


def _decode(codec: ByteBpe, rows: pa.Array) -> pa.Array:
    texts = [
        codec.decode(r.values.drop_null().to_numpy()) if r.is_valid else ""
        for r in rows
    ]
    return pa.array(texts, pa.string())
