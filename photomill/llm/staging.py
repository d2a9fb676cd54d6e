"""Stage intermediate tables in the cluster's shared directory so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from photomill.cluster import use_default_settings, new_scratch_dir
from photomill.sources.locations import escape_glob, resolve

# A function that stages a DataFrame in a directory named after the given purpose.
Store = Callable[[DataFrame, str], DataFrame]

MAX_BROADCAST_BYTES = 16 << 20

# Keep row groups small even with multi-megabyte rows, to bound writer and reader memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_STAGING_SETTINGS = {
    # Delete shuffle files when the query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stage(rows: DataFrame, purpose: str, *, codec: str = "snappy") -> DataFrame:
    """Materialize `rows` as Parquet and read them back to truncate the lineage."""
    return _materialize_parquet(
        rows, new_scratch_dir(rows.sparkSession, purpose), codec
    )


@contextmanager
def temporary_store() -> Iterator[Store]:
    """Yield a function like `stage` whose directories are deleted when the context exits."""
    with ExitStack() as cleanup_stack:

        def stage_temporary(rows: DataFrame, purpose: str) -> DataFrame:
            uri = new_scratch_dir(rows.sparkSession, purpose)
            file_system, path = resolve(rows.sparkSession, uri)
            cleanup_stack.callback(file_system.delete, path, True)
            return _materialize_parquet(rows, uri, "zstd")

        yield stage_temporary


def broadcast_if_small(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if `n_bytes`, an upper bound on size, is small enough to skip a shuffle."""
    return broadcast(rows) if n_bytes <= MAX_BROADCAST_BYTES else rows


def compute_num_tasks(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that uses every core and gives each task at most `max_per_task`."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // max_per_task))


def _materialize_parquet(rows: DataFrame, uri: str, codec: str) -> DataFrame:
    spark = rows.sparkSession
    with use_default_settings(spark, _STAGING_SETTINGS):
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(uri, compression=codec)
    return spark.read.schema(rows.schema).parquet(escape_glob(uri))
