"""Profile and prepare the featurizer's input files: labels, counts, skipped files and shards.

Only `assign_shards` touches file contents; the reports read only paths and lengths.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from photomill.cluster import checkpoint
from photomill.defaults import N_SHARDS, PHOTO_EXTENSION, TRIAL_SAMPLE_SIZE
from photomill.functions.paths import (
    Extensions,
    depth,
    extension,
    is_hidden,
    is_photo,
    parent_label,
)
from photomill.functions.reporting import rounded_mean
from photomill.operators.label_join import join_by_label
from photomill.sources.tables import table_from_columns

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1

# Maximum number of paths to push down to the scan, which can then skip non-matching row groups.
_MAX_PUSHED_PATHS = 500


def with_label(files: DataFrame) -> DataFrame:
    """Add each file's parent folder as its ``label``."""
    return files.withColumn("label", parent_label("path"))


def labelled_photos(
    files: DataFrame, suffix: Extensions = PHOTO_EXTENSION
) -> DataFrame:
    """Return the files that the featurizer accepts, with their labels."""
    return with_label(files.filter(is_photo(ending=suffix)))


def check_labels(photos: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each photo's label and depth, and whether the label is a known class."""
    known_classes = classes.select("label", lit(True).alias("known"))
    return join_by_label(photos, known_classes, "left").select(
        "path",
        "label",
        depth("path").alias("depth"),
        isnotnull("known").alias("known_class"),
    )


def count_labels(photos: DataFrame) -> DataFrame:
    """Count photos and bytes per label, and add the total count and the mean count per label."""
    aggregates = count("*").alias("n_files"), F.sum("length").alias("total_bytes")
    counts = checkpoint(photos.groupBy("label").agg(*aggregates))
    overall = struct(
        F.sum("n_files").alias("n_total"), rounded_mean("n_files").alias("mean_files")
    )
    with_totals = counts.withColumn("overall", counts.agg(overall).scalar())
    return with_totals.select(*counts.columns, "overall.*")


def count_skipped(files: DataFrame, suffix: str = PHOTO_EXTENSION) -> DataFrame:
    """Count files and bytes by extension and outcome (``taken`` or the skip reason)."""
    outcome = (
        when(is_hidden("path"), "hidden")
        .when(col("length") == 0, "empty")
        .when(~col("path").endswith(suffix), "other_ending")
        .otherwise("taken")
    )
    return files.groupBy(
        outcome.alias("outcome"), extension("path").alias("extension")
    ).agg(count("*").alias("n_files"), F.sum("length").alias("total_bytes"))


def deterministic_sample(photos: DataFrame, size: int = TRIAL_SAMPLE_SIZE) -> DataFrame:
    """Sample the `size` photos with the smallest SHA-256 path hashes, regardless of row order."""
    sampled_paths = photos.select("path").orderBy(sha2("path", 256)).limit(size)
    if size > _MAX_PUSHED_PATHS:
        return photos.join(sampled_paths, "path", "left_semi")
    return photos.filter(
        col("path").isin([row.path for row in sampled_paths.collect()])
    )


def assign_shards(photos: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Add a ``shard`` to scanned photos so that shard sizes differ by at most one.

    Rows are assigned round-robin, with each partition continuing where the previous one ended. No
    file contents are shuffled, and every shard is spread across all tasks. The assignment depends
    on how the scan is partitioned, so persist the result before reusing it.
    """
    with_partition_id = photos.withColumn("_task", spark_partition_id())
    # Collects one row per scan partition, which also bounds the broadcast below.
    partition_sizes = dict(with_partition_id.groupBy("_task").count().collect())
    offsets = list(accumulate(partition_sizes.values(), initial=0))[:-1]
    offsets_df = table_from_columns(
        photos.sparkSession, "_task int, _start bigint", list(partition_sizes), offsets
    )
    indexed = with_partition_id.withColumn(
        "_place", monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    )
    global_index = zeroifnull("_start") + col("_place")
    return indexed.join(broadcast(offsets_df), "_task", "left").select(
        *photos.columns, (global_index % n_shards).cast("int").alias("shard")
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the position, name and SQL type of every column."""
    names, types = zip(*df.dtypes)
    schema = "position int, column_name string, data_type string"
    return table_from_columns(
        df.sparkSession, schema, range(1, len(names) + 1), names, types
    )
