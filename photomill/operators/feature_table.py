"""Validation, filtering and splitting of feature tables (``path, label, features``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from photomill.defaults import FEATURE_DIM, HOLDOUT_PATH_MARKER
from photomill.functions.paths import is_held_out, parent_label
from photomill.functions.vectors import is_valid_vector


def filter_valid_vectors(
    df: DataFrame, width: int = FEATURE_DIM, column: str = "features"
) -> DataFrame:
    """Return rows whose vector has exactly `width` values, all finite."""
    return df.filter(is_valid_vector(column, width))


def labelled_rows(df: DataFrame) -> DataFrame:
    """Return rows with a non-null label."""
    return df.filter(isnotnull("label"))


def split_held_out(
    df: DataFrame, marker: str = HOLDOUT_PATH_MARKER
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets. Rows whose path contains `marker` are held out."""
    is_holdout = is_held_out(mark=marker)
    return df.filter(~is_holdout), df.filter(is_holdout)


def validate(df: DataFrame, width: int = FEATURE_DIM) -> DataFrame:
    """Return a one-row report with the table's shape, issue counts by type and a pass/fail flag."""
    length = array_size("features")
    n_rows = count("*")
    n_valid = count_if(is_valid_vector(width=width))
    return df.agg(
        n_rows.alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        count_if(length.isNull()).alias("n_null"),
        count_if(length != width).alias("n_wrong_length"),
        (count_if(length == width) - n_valid).alias("n_bad_values"),
        n_valid.alias("n_usable"),
        count_if(isnull("label")).alias("n_unlabelled"),
        ((n_rows > 0) & (n_rows == n_valid)).alias("passed"),
    )


def preview(df: DataFrame, n_rows: int = 5, n_values: int = 5) -> DataFrame:
    """Return the first `n_rows` rows by path, with each vector's length and leading values."""
    preview_df = df.select(
        "path",
        "label",
        array_size("features").alias("n_features"),
        F.slice("features", 1, n_values).alias("first_values"),
    )
    return preview_df.orderBy("path").limit(n_rows)


def mismatched_labels(df: DataFrame) -> DataFrame:
    """Return rows whose label is missing or differs from the parent directory name."""
    issue = when(isnull("label"), "missing").otherwise("different")
    return df.select(
        "path", "label", parent_label().alias("folder_label"), issue.alias("problem")
    ).filter(~col("label").eqNullSafe(col("folder_label")))
