"""Column expression helpers for document text and row keys."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    row_number,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The columns that identify and order documents, and the sentinel rank used for nulls.
KEY_COLUMNS = ["doc_rank", "doc_hash"]
MAX_LONG = (1 << 63) - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return array_remove(split(null_to_empty(text), WHITESPACE_PATTERN), "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def select_before_explode(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns so that a subsequent explode does not recompute them.

    Spark's generated code evaluates a column where it is first used, which would be once per
    exploded row. As the output of a generator, it is evaluated once per input row.
    """
    return df.select(inline(array(struct(*columns))))


def sequence_from_one(stop: Column) -> Column:
    """Return the array 1, 2, ..., `stop`, or an empty array if `stop` is below 1."""
    return when(stop >= 1, sequence(lit(1), stop)).otherwise(array())


def with_row_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `KEY_COLUMNS`, with the input columns in a ``row`` struct to avoid name collisions.

    Keys are never null and sort by id. Rows with the same id, text and `extra_columns` share a key.
    """
    hash_inputs = [isnull("doc_id"), isnull("text"), "text", *extra_columns]
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_LONG)).alias("doc_rank"),
        xxhash64(*hash_inputs).alias("doc_hash"),
        struct("*").alias("row"),
    )


def is_first_copy() -> Column:
    """Return a flag that is true for exactly one row per key in the output of `with_row_key`."""
    return row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy(lit(0))) == 1
