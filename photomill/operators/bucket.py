"""Reconstruct the state of the bucket that photos are synced to from its write events.

An event has ``write_id, object_key, size_bytes, last_modified, received_at``. Events may be
duplicated and arrive out of order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from photomill.defaults import FEATURE_DIM, PHOTO_EXTENSION, TRAIN_FOLDER
from photomill.functions.paths import (
    ancestor_prefixes,
    entry_path,
    parent_folder,
    folder_prefix,
    is_hidden,
    object_key,
)
from photomill.functions.reporting import sum_or_zero, utc_month
from photomill.functions.vectors import is_valid_vector

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def latest_objects(events: DataFrame) -> DataFrame:
    """Return the latest write per key, using an aggregate so that tasks deduplicate map-side."""
    latest = F.max(struct("last_modified", "write_id", "size_bytes"))
    return (
        events.groupBy("object_key")
        .agg(latest.alias("last"))
        .select("object_key", "last.*")
    )


def inventory_by_prefix(events: DataFrame) -> DataFrame:
    """Count the objects and bytes currently stored under each prefix, recursively."""
    folder_totals = (
        latest_objects(events)
        .groupBy(folder_prefix("object_key").alias("folder"))
        .agg(
            count("*").alias("n_objects"),
            sum_or_zero("size_bytes").alias("total_bytes"),
            count_if(isnull("size_bytes")).alias("n_unknown_size"),
            F.max("last_modified").alias("last_modified"),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_objects", "total_bytes", "n_unknown_size")
    ]
    return (
        folder_totals.withColumn("prefix", explode(ancestor_prefixes("folder")))
        .groupBy("prefix")
        .agg(*sums, F.max("last_modified").alias("last_modified"))
    )


def estimate_monthly_growth(events: DataFrame) -> DataFrame:
    """Count events per UTC month, and estimate monthly and cumulative distinct keys written."""
    sketch = hll_sketch_agg(xxhash64("object_key"), _SKETCH_BITS)
    monthly = events.groupBy(utc_month("last_modified").alias("month_start")).agg(
        count("*").alias("n_notices"), sketch.alias("keys")
    )
    # This unpartitioned window holds only one 16 kB sketch per month, regardless of event volume.
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("month_start"))
    return monthly.select(
        "month_start",
        "n_notices",
        hll_sketch_estimate("keys").alias("n_objects"),
        hll_sketch_estimate(cumulative_sketch).alias("n_objects_so_far"),
    )


def unreadable_files(entries: DataFrame) -> DataFrame:
    """Return the files that a sync must skip because their size or modification time is null."""
    return entries.filter(~col("is_dir") & ~_is_readable())


def files_to_upload(
    entries: DataFrame, events: DataFrame, root: str = TRAIN_FOLDER
) -> DataFrame:
    """Return the files whose object under `root` is missing, differs in size, or is older."""
    files = entries.filter(~col("is_dir") & _is_readable()).select(
        entry_path(root).alias("object_key"), "size_bytes", "modification_time"
    )
    objects = latest_objects(events.filter(col("object_key").startswith(f"{root}/")))
    reason = (
        when(isnull("write_id"), "new")
        .when(~col("stored_bytes").eqNullSafe(col("size_bytes")), "size")
        .when(col("modification_time") > col("last_modified"), "newer")
    )
    return (
        files.join(
            objects.withColumnRenamed("size_bytes", "stored_bytes"),
            "object_key",
            "left",
        )
        .select("object_key", "size_bytes", reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def coverage_by_key(
    events: DataFrame,
    features: DataFrame,
    feature_dim: int = FEATURE_DIM,
    suffix: str = PHOTO_EXTENSION,
) -> DataFrame:
    """Return each key's ``status`` (covered, faulty, missing or orphan) and feature ``n_rows``.

    The two tables are unioned and aggregated once, which also deduplicates the events.
    """
    photos = events.filter(
        col("object_key").endswith(suffix) & ~is_hidden("object_key")
    )
    key_flags = photos.select("object_key", lit(True).alias("photo")).unionByName(
        features.select(
            object_key("path").alias("object_key"),
            is_valid_vector(width=feature_dim).eqNullSafe(True).alias("usable"),
        ),
        allowMissingColumns=True,
    )
    status = (
        when(count("photo") == 0, "orphan")
        .when(count("usable") == 0, "missing")
        .when(bool_or("usable"), "covered")
        .otherwise("faulty")
    )
    return key_flags.groupBy("object_key").agg(
        status.alias("status"), count("usable").alias("n_rows")
    )


def coverage_by_folder(key_coverage: DataFrame) -> DataFrame:
    """Aggregate the output of `coverage_by_key` by folder."""
    status = col("status")
    return key_coverage.groupBy(parent_folder("object_key").alias("folder")).agg(
        count_if(status != "orphan").alias("n_photos"),
        count_if(status == "covered").alias("n_covered"),
        count_if(status == "faulty").alias("n_faulty"),
        count_if(status == "missing").alias("n_missing"),
        sum_or_zero(when(status == "orphan", col("n_rows"))).alias("n_orphans"),
    )


def _is_readable() -> Column:
    return isnotnull("size_bytes") & isnotnull("modification_time")
