"""Class balance reports computed from a directory listing.

A listing has ``folder, entry_name, is_dir, size_bytes, modification_time``. Reports aggregate
before joining the known classes, so a dominant class is a single row and cannot skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    percentile_approx,
    substring_index,
    zeroifnull,
)

from photomill.defaults import PHOTO_EXTENSION
from photomill.functions.paths import is_hidden, is_photo
from photomill.functions.reporting import rounded_mean, sum_or_zero, utc_month

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def class_counts_with_mean(
    counts: DataFrame, classes: DataFrame, count_col: str, mean_col: str
) -> DataFrame:
    """Return each known class's `count_col` (0 if absent) and the unweighted mean as `mean_col`."""
    class_counts = classes.join(counts, "label", "left").select(
        "label", zeroifnull(count_col).alias(count_col)
    )
    return class_counts.withColumn(
        mean_col, class_counts.agg(rounded_mean(count_col)).scalar()
    )


def entries_per_class(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """Count entries of any type directly in each class folder, and add the mean across classes."""
    counts = entries.groupBy(col("folder").alias("label")).agg(
        count("*").alias("n_entries")
    )
    return class_counts_with_mean(counts, classes, "n_entries", "mean_entries")


def count_entries_by_type(
    entries: DataFrame, classes: DataFrame, suffix: str = PHOTO_EXTENSION
) -> DataFrame:
    """Count the photos, subfolders and skipped files in each class.

    Nested photos are counted separately, because they would be labelled with their subfolder.
    """
    is_direct = ~col("folder").contains("/")
    is_photo_file = (
        ~col("is_dir")
        & is_photo("entry_name", "size_bytes", suffix)
        & ~is_hidden("folder")
    )
    counts = entries.groupBy(substring_index("folder", "/", 1).alias("label")).agg(
        count_if(is_direct).alias("n_entries"),
        count_if(is_direct & is_photo_file).alias("n_photos"),
        count_if(is_direct & col("is_dir")).alias("n_subfolders"),
        count_if(~is_direct & is_photo_file).alias("n_nested_photos"),
    )
    n_skipped = (col("n_entries") - col("n_photos") - col("n_subfolders")).alias(
        "n_skipped"
    )
    return (
        classes.join(counts, "label", "left")
        .select(
            "label",
            "n_entries",
            "n_photos",
            "n_subfolders",
            n_skipped,
            "n_nested_photos",
        )
        .fillna(0)
    )


def monthly_growth(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """Count files and bytes per class and UTC month, with a running count and monthly share."""
    monthly = (
        entries.filter(~col("is_dir") & isnotnull("modification_time"))
        .groupBy(
            col("folder").alias("label"),
            utc_month("modification_time").alias("month_start"),
        )
        .agg(
            count("*").alias("n_files"), sum_or_zero("size_bytes").alias("total_bytes")
        )
        .join(classes, "label", "left_semi")
    )
    running_total = F.sum("n_files").over(
        Window.partitionBy("label").orderBy("month_start")
    )
    month_total = F.sum("n_files").over(Window.partitionBy("month_start"))
    return monthly.withColumns(
        {
            "n_files_so_far": running_total,
            "share_of_month": col("n_files") / month_total,
        }
    )


def size_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 file sizes per class, including subfolders."""
    files = entries.filter(
        ~col("is_dir") & isnotnull("size_bytes") & (col("folder") != "")
    )
    quantiles = percentile_approx("size_bytes", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return files.groupBy(substring_index("folder", "/", 1).alias("label")).agg(
        count("*").alias("n_files"),
        quantiles[0].alias("p50_bytes"),
        quantiles[1].alias("p90_bytes"),
        quantiles[2].alias("p99_bytes"),
        F.max("size_bytes").alias("max_bytes"),
    )
