"""Block nested loop join, for kernels that must compare each row with an entire side table."""

import math
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from photomill.cluster import checkpoint, ship_package, use_scan_settings
from photomill.operators.folding import Batches
from photomill.sources.tables import empty_table

# Rows per block: 84 MB of 64-bit vectors at the default feature dimension.
BLOCK_ROWS = 8192


class BlockResults(NamedTuple):
    """A kernel's output, and whether each call received the entire side table."""

    rows: DataFrame
    saw_all: bool


def apply_blockwise(
    df: DataFrame,
    row_key: str,
    side_df: DataFrame,
    side_key: str,
    kernel: Callable[[Batches, pa.Table], Batches],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> BlockResults:
    """Run ``kernel(row batches, side block)``, covering every (row, side row) pair exactly once.

    If the side table fits in one block, it is broadcast and `df` is not shuffled. Otherwise both
    are hash-partitioned into blocks by their unique keys, which avoids skew from labels or
    duplicate vectors, and each task processes one block from each side. Kernels return only their
    top-k results, so the cross product never leaves a task.
    """
    spark = df.sparkSession
    ship_package(spark)
    with use_scan_settings(spark):
        head = side_df.limit(block_rows + 1).toArrow()
    if not head.num_rows:
        return BlockResults(empty_table(spark, schema), True)
    if head.num_rows <= block_rows:
        side_broadcast = spark.sparkContext.broadcast(head.combine_chunks())
        results = df.mapInArrow(
            lambda batches: kernel(batches, side_broadcast.value), schema
        )
        return BlockResults(results, True)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_tile(row_block: pa.Table, side_block: pa.Table) -> pa.Table:
        results = (
            kernel(iter(row_block.to_batches()), side_block)
            if side_block.num_rows
            else []
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    side_df = checkpoint(side_df)
    n_row_blocks = max(math.ceil(df.count() / block_rows), 1)
    n_side_blocks = math.ceil(side_df.count() / block_rows)
    left = df.withColumn("_row_block", _block_id(row_key, n_row_blocks))
    left = left.withColumn("_side_block", _explode_block_ids(n_side_blocks))
    # toDF assigns new expression IDs; a cogroup drops columns whose IDs appear on both sides.
    right = side_df.toDF(*side_df.columns).withColumn(
        "_side_block", _block_id(side_key, n_side_blocks)
    )
    right = right.withColumn("_row_block", _explode_block_ids(n_row_blocks))
    tile_keys = ("_row_block", "_side_block")
    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    return BlockResults(tiles.applyInArrow(apply_to_tile, schema), False)


def schema_fields(df: DataFrame, columns: list[str]) -> list[str]:
    """Return the DDL field definitions of the given columns."""
    types = dict(df.dtypes)
    return [f"`{name}` {types[name]}" for name in columns]


def _block_id(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
