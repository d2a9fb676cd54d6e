"""Cluster utilities: shared scratch space, scoped settings, partitioning and code distribution."""

import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark's defaults suit large files with small rows. Photo jobs have small files and large rows.
SCAN_SETTINGS = {
    # At the default of 4 MB, a task gets only 32 photos, and a small table only one task.
    "spark.sql.files.openCostInBytes": "32k",
    # Keep batches of vectors or pixels small enough to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
}

# Reduce disk usage for jobs whose tables are mostly vectors and far larger than the source photos.
DISK_SETTINGS = {
    # Snappy compresses numeric data poorly, even doubles that were upcast from floats.
    "spark.sql.parquet.compression.codec": "zstd",
    # Delete a query's shuffle files when it ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# The minimum photo count that justifies a task, and the count per core above which size-based
# partitioning already produces several tasks.
_MIN_ROWS_PER_TASK = 32
_TARGET_ROWS_PER_CORE = 50_000

_sessions_with_package: weakref.WeakSet[SparkContext | SparkSession] = weakref.WeakSet()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="photomill-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    with use_scan_settings(df.sparkSession):
        return df.checkpoint()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for actions run in the block, and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager:
    """Like `settings`, but only apply keys that are not already set."""
    unset_values = {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
    return settings(spark, unset_values)


def use_scan_settings(spark: SparkSession) -> AbstractContextManager:
    """Apply `SCAN_SETTINGS` to actions run in the block, without overriding user settings."""
    return use_default_settings(spark, SCAN_SETTINGS)


def use_disk_settings(spark: SparkSession) -> AbstractContextManager:
    """Apply `DISK_SETTINGS` to actions run in the block, without overriding user settings."""
    return use_default_settings(spark, DISK_SETTINGS)


def get_num_partitions(df: DataFrame) -> int:
    """Return the partition count. Cheap for a scan, but executes any shuffle in the plan."""
    return df.rdd.getNumPartitions()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan evenly across executors before an expensive per-row operation.

    The scan is shuffled only if it may leave half the cores idle. The split count alone is
    misleading: a row group belongs to one split, and other splits over its byte range are empty.
    Many files always produce many non-empty splits. A few small files are shuffled without counting
    non-empty partitions, because the shuffle is cheaper than the check.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = get_num_partitions(df)
    n_files = len(df.inputFiles())
    n_nonempty = min(n_splits, n_files or n_splits)
    if n_nonempty * 2 <= n_cores < n_splits:
        n_nonempty = df.select(spark_partition_id()).distinct().count()
    return df.repartition(max(n_cores, n_splits)) if n_nonempty * 2 <= n_cores else df


def repartition_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Like `spread`, but for a join result of about `n_rows` rows.

    Spark sizes join output partitions by bytes rather than by compute cost.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_rows > n_cores * _TARGET_ROWS_PER_CORE:
        return df
    return df.repartition(min(n_cores, n_rows // _MIN_ROWS_PER_TASK + 1))


def get_or_build_archive(
    name: str, get_members: Callable[[], Mapping[str, bytes]]
) -> Path:
    """Return an archive under the SparkFiles root to serve to executors, building it if missing."""
    archive_path = Path(SparkFiles.getRootDirectory(), "photomill-archives", name)
    if not archive_path.exists():
        members = get_members()
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for member_name, content in members.items():
                zip_file.writestr(member_name, content)
    return archive_path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers."""
    package_dir = Path(__file__).parent
    # A package imported from an archive came through --py-files, so the workers already have it.
    if spark in _sessions_with_package or not package_dir.is_dir():
        return

    def read_sources() -> dict[str, bytes]:
        files = package_dir.rglob("*.py")
        return {
            file.relative_to(package_dir.parent).as_posix(): file.read_bytes()
            for file in files
        }

    archive_path = get_or_build_archive("photomill-sources.zip", read_sources)
    if spark.sparkContext not in _sessions_with_package:
        spark.sparkContext.addPyFile(str(archive_path))
    # An isolated session's workers see only the files that were added through that session.
    if spark.conf.get("spark.sql.artifact.isolation.enabled") == "true":
        spark.sql(f"ADD FILE '{archive_path.as_uri()}'")
    _sessions_with_package.update([spark, spark.sparkContext])
