"""Find exact duplicate texts by inserting their full bytes into Patricia tries.

Duplicates are first combined within each input batch, so even a text that makes up a third of the
corpus is shuffled only once per batch. Length and hash are used only as partition keys; each
partition's trie compares every byte. A trie that exceeds its memory budget spills subtrees to
shared storage, and the next pass repartitions them.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from photomill.cluster import ship_package
from photomill.llm.patricia import PatriciaTrie, Terminal
from photomill.llm.staging import stage, compute_num_tasks
from photomill.llm.text import null_to_empty

TRIE_BYTES = 64 << 20

_ROWS_PER_BATCH = 1024

# A bundle groups the duplicates of one text within an input batch, smallest id first.
_BUNDLE_SCHEMA = pa.schema(
    {"text": pa.binary(), "text_sha256": pa.string(), "doc_ids": pa.list_(pa.int64())}
)

# A trie terminal. The first three columns form its `owner`; text is null once it is finalised.
_TERMINAL_SCHEMA = pa.schema(
    {
        "unnamed": pa.bool_(),
        "keep_id": pa.int64(),
        "keep_bundle": pa.int64(),
        "group_size": pa.int64(),
        "bundles": pa.list_(pa.int64()),
        "text": pa.binary(),
    }
)


def find_exact_duplicate_groups(
    docs: DataFrame, *, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, normalised`` for every row.

    Texts are compared after collapsing each whitespace run to one space, without trimming. Exactly
    one row per group is marked ``kept``, even if rows are fully duplicated. That row has the
    group's smallest id, ``keep_id``, which is null only if every id in the group is null.
    """
    if trie_bytes < 2:
        raise ValueError(f"A trie needs some memory, got {trie_bytes} bytes")
    ship_package(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    bundles = texts.mapInArrow(_bundle_duplicates, from_arrow_schema(_BUNDLE_SCHEMA))
    bundles = bundles.withColumn("length", octet_length("text"))
    bundles = stage(
        bundles.withColumn("bundle", monotonically_increasing_id()), "text-bundles"
    )

    bundle_groups = _resolve_terminals(bundles, trie_bytes).select(
        explode("bundles").alias("bundle"), "keep_id", "keep_bundle", "group_size"
    )
    rows = bundles.join(bundle_groups, "bundle").select(
        "*", posexplode("doc_ids").alias("i", "doc_id")
    )
    return rows.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "bundle = keep_bundle AND i = 0 AS kept",
        "text_sha256",
        "CAST(text AS string) AS normalised",
    )


def normalise_whitespace(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace to one space, including leading and trailing runs."""
    return b" ".join((b"^" + text + b"$").split())[1:-1]


def _resolve_terminals(bundles: DataFrame, trie_bytes: int) -> DataFrame:
    """Return one terminal per distinct text, repeating the merge until nothing spills."""
    pending = bundles.selectExpr(
        "doc_ids[0] IS NULL AS unnamed",
        "doc_ids[0] AS keep_id",
        "bundle AS keep_bundle",
        "CAST(size(doc_ids) AS long) AS group_size",
        "array(bundle) AS bundles",
        "text",
    )
    n_bytes = bundles.agg(F.sum("length")).first()[0] or 0
    resolved = []
    while n_bytes is not None:
        n_tasks = compute_num_tasks(bundles.sparkSession, n_bytes, trie_bytes // 2)
        content_hash = xxhash64(lit(len(resolved)), "text")
        partitioned = pending.repartition(n_tasks, octet_length("text"), content_hash)
        merge = partial(merge_terminals, trie_bytes=trie_bytes)
        terminals = stage(
            partitioned.mapInArrow(merge, from_arrow_schema(_TERMINAL_SCHEMA)),
            "terminals",
        )
        resolved.append(terminals.where("text IS NULL"))
        pending = terminals.where("text IS NOT NULL")
        n_bytes = pending.agg(F.sum(octet_length("text"))).first()[0]
    return reduce(lambda a, b: a.union(b), resolved)


def merge_terminals(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's terminals by text, yielding spills as they occur, then final ones."""
    trie = PatriciaTrie(trie_bytes)
    for batch in batches:
        spilled = []
        for *owner, size, members, text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            spilled += trie.insert(text, Terminal(tuple(owner), size, members))
        yield from _to_record_batches(
            ((*t.owner, t.size, t.members, key) for key, t in spilled), _TERMINAL_SCHEMA
        )
    final_rows = ((*t.owner, t.size, t.members, None) for _, t in trie.entries())
    yield from _to_record_batches(final_rows, _TERMINAL_SCHEMA)


def _bundle_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trie, sorted_batch = PatriciaTrie(), batch.sort_by("doc_id")
        for doc_id, text in zip(
            sorted_batch["doc_id"].to_pylist(), sorted_batch["text"].to_pylist()
        ):
            trie.insert(
                normalise_whitespace(text),
                Terminal((doc_id is None, doc_id), 1, [doc_id]),
            )
        bundles = (
            (text, sha256(text).hexdigest(), t.members) for text, t in trie.entries()
        )
        yield from _to_record_batches(bundles, _BUNDLE_SCHEMA)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )
