"""Helpers for deriving columns from a single input column with batched NumPy functions."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from photomill.cluster import ship_package
from photomill.functions.arrays import CHUNK_ROWS, chunks, to_list_array, to_matrix

# Takes a batch of non-null values and returns, for each output column, one result per value.
Step = Callable[[pa.Array], Sequence]


def with_computed_columns(
    df: DataFrame,
    source: Column | str,
    make_step: Callable[[], Step],
    fields: str,
    batch_size: int,
) -> DataFrame:
    """Append `fields`, computed from `source` in batches of `batch_size` rows. Nulls propagate.

    `make_step` is called once per task, so use it for setup such as loading a model. A step may
    return a matrix for an array column.
    """
    if batch_size < 1:
        raise ValueError(f"A batch needs at least one row, got {batch_size}")
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(fields)
    result_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = make_step()
        for chunk in chunks(batches, batch_size):
            yield _apply_to_non_null(step, chunk, result_type)

    # Mark the UDF nondeterministic, or a filter on its output makes the optimizer run it twice.
    computed = df.withColumn("_computed", compute.asNondeterministic()(source))
    passthrough_cols = [name for name in df.columns if name not in schema.names]
    return computed.select(*passthrough_cols, "_computed.*")


def with_vector_results(
    df: DataFrame, column: str, compute: Callable[[np.ndarray], Sequence], fields: str
) -> DataFrame:
    """Append `fields`, computed from a float64 matrix of the valid vectors in `column`."""

    def step(vectors: pa.Array) -> Sequence:
        return compute(to_matrix(vectors))

    return with_computed_columns(df, column, lambda: step, fields, CHUNK_ROWS)


def _apply_to_non_null(
    step: Step, values: pa.Array, result_type: pa.StructType
) -> pa.Array:
    if values.null_count == len(values):
        return pa.nulls(len(values), result_type)
    results = step(values.drop_null())
    columns = [
        _to_arrow(result, field.type) for result, field in zip(results, result_type)
    ]
    computed = pa.StructArray.from_arrays(columns, fields=list(result_type))
    if not values.null_count:
        return computed
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)
    return computed.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))


def _to_arrow(result: Sequence, data_type: pa.DataType) -> pa.Array:
    if isinstance(result, np.ndarray) and result.ndim == 2:
        return to_list_array(result).cast(data_type)
    return pa.array(result, data_type)
