"""Tree aggregation of mergeable NumPy summaries, such as moments and sketches.

Each task pre-aggregates its rows before the shuffle, and the partial aggregates are merged in
levels with bounded fan-in. The data received by a task or the driver is therefore bounded
regardless of table size, and a skewed key with a third of the rows costs no more than any other.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from photomill.cluster import get_num_partitions, ship_package, use_scan_settings
from photomill.functions.arrays import iter_matrices

Summary = TypeVar("Summary")
Batches = Iterator[pa.RecordBatch]

# Maximum summaries per merge, for table-level summaries (which are large) and per-label ones.
FAN_IN = 12
LABEL_FAN_IN = 1024

PARTIAL_FIELDS = "slot int, summary binary"
LABEL_PARTIAL_FIELDS = f"label string, {PARTIAL_FIELDS}"


def total(summaries: Iterable[Summary]) -> Summary | None:
    """Sum the summaries, consuming one at a time. Return None if there are none."""
    result = None
    for summary in summaries:
        result = summary if result is None else result + summary
    return result


def fold(
    df: DataFrame,
    summarize: Callable[[Batches], Iterable[Summary]],
    merge: Callable[[Iterable[Summary]], Summary | None] = total,
    fan_in: int = FAN_IN,
) -> Summary | None:
    """Tree-aggregate all rows into one summary in a single pass. Return None if `df` is empty."""
    spark = df.sparkSession
    ship_package(spark)

    def combine(summaries: Iterable[Summary]) -> Batches:
        if (merged := merge(summaries)) is not None:
            yield serialize_partials([merged], TaskContext.get().partitionId())

    with use_scan_settings(spark):
        partials = df.mapInArrow(
            lambda batches: combine(summarize(batches)), PARTIAL_FIELDS
        )
        for n_slots in _merge_level_sizes(get_num_partitions(partials), fan_in):
            grouped = partials.repartitionById(n_slots, col("slot") % n_slots)
            partials = grouped.mapInArrow(
                lambda batches: combine(unpack(batches)), PARTIAL_FIELDS
            )
        return merge(unpack(partials.toArrow().to_batches()))


def aggregate_vectors(
    df: DataFrame, column: str, summarize: Callable[[np.ndarray], Summary]
) -> Summary | None:
    """Run `fold` on a column of valid vectors, passing them to `summarize` as float64 matrices."""
    return fold(
        df.select(column),
        lambda batches: map(summarize, iter_matrices(batches, column)),
    )


def serialize_label_partials(
    summaries: Mapping[str | None, Any], slot: int
) -> pa.RecordBatch:
    """Serialize a task's per-label summaries to a batch with schema `LABEL_PARTIAL_FIELDS`."""
    labels = pa.array(list(summaries), pa.string())
    return serialize_partials(summaries.values(), slot).add_column(0, "label", labels)


def merge_by_label(
    partials: DataFrame,
    n_slots: int,
    finalize: Callable[[Any], Mapping[str, Any]],
    schema: str,
    fan_in: int = LABEL_FAN_IN,
) -> DataFrame:
    """Merge each label's partials from `n_slots` slots and finalize them into a row of `schema`."""

    def merge_slot(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield serialize_label_partials(
            {key[0].as_py(): total(unpack(batches))}, key[1].as_py()
        )

    def finalize_label(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        row = {"label": key[0], **finalize(total(unpack(batches)))}
        yield pa.record_batch({name: [value] for name, value in row.items()})

    for n_merged in _merge_level_sizes(n_slots, fan_in):
        grouped = partials.withColumn("slot", col("slot") % n_merged).groupBy(
            "label", "slot"
        )
        partials = grouped.applyInArrow(merge_slot, LABEL_PARTIAL_FIELDS)
    return partials.groupBy("label").applyInArrow(
        finalize_label, f"label string, {schema}"
    )


def serialize_partials(summaries: Iterable[Any], slot: int) -> pa.RecordBatch:
    """Pickle summaries into a `PARTIAL_FIELDS` batch to pass between stages of the same job."""
    serialized = [
        pickle.dumps(summary, pickle.HIGHEST_PROTOCOL) for summary in summaries
    ]
    slots = pa.array([slot] * len(serialized), pa.int32())
    return pa.record_batch(
        {"slot": slots, "summary": pa.array(serialized, pa.binary())}
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Deserialize the summaries in batches produced by `serialize_partials`."""
    return (
        pickle.loads(value.as_buffer())
        for batch in batches
        for value in batch["summary"]
    )


def _merge_level_sizes(n_partials: int, fan_in: int) -> Iterator[int]:
    """Yield the number of partials after each merge level, until at most `fan_in` remain."""
    while n_partials > fan_in:
        n_partials = math.ceil(n_partials / fan_in)
        yield n_partials
