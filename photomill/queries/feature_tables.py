"""Queries that validate, write and export the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from photomill.cluster import new_scratch_dir, spread
from photomill.functions.vectors import from_text, to_doubles, to_floats, to_vector
from photomill.operators import feature_table
from photomill.plans.upkeep import quarantine_invalid_features
from photomill.queries.inputs import (
    IS_USABLE_SQL,
    USABLE_FEATURES_SQL,
    read_valid_features,
)
from photomill.sources.sinks import read_csv, write_csv, write_parquet
from photomill.sources.tables import read_features, read_parquet, read_table, table_uri

_FAULT_SQL = """
    CASE
        WHEN features IS NULL THEN 'null'
        WHEN len(features) <> 1280 THEN 'wrong_length'
        WHEN list_count(features) < 1280 THEN 'null_element'
        WHEN len(list_filter(features, lambda v: isfinite(v))) < 1280 THEN 'not_finite'
    END
"""


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema, then count the rows with and without 1280 finite feature values."""
    return feature_table.validate(
        read_features(spark, table_uri(data_dir, "feature_vectors"))
    )


VALIDATE_FEATURE_TABLE_SQL = f"""
    SELECT
        count(*) AS n_rows,
        (SELECT count(*) FROM (DESCRIBE feature_vectors))::INT AS n_columns,
        min(len(features))::INT AS min_length,
        max(len(features))::INT AS max_length,
        count(*) FILTER (fault = 'null') AS n_null,
        count(*) FILTER (fault = 'wrong_length') AS n_wrong_length,
        count(*) FILTER (fault IN ('null_element', 'not_finite')) AS n_bad_values,
        count(*) FILTER ({IS_USABLE_SQL}) AS n_usable,
        count(*) - count(label) AS n_unlabelled,
        count(*) > 0 AND count(fault) = 0 AS passed
    FROM (SELECT *, {_FAULT_SQL} AS fault FROM feature_vectors)
"""


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the feature table."""
    return feature_table.preview(read_table(spark, data_dir, "feature_vectors"))


PREVIEW_FEATURES_SQL = """
    SELECT path, label, len(features)::INT AS n_features, features[1:5] AS first_values
    FROM feature_vectors
    ORDER BY path
    LIMIT 5
"""


def label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature rows whose label does not match their parent folder."""
    return feature_table.mismatched_labels(
        read_table(spark, data_dir, "feature_vectors")
    )


LABEL_MISMATCHES_SQL = """
    SELECT
        path,
        label,
        string_split(path, '/')[-2] AS folder_label,
        if(label IS NULL, 'missing', 'different') AS problem
    FROM feature_vectors
    WHERE label IS DISTINCT FROM folder_label
"""


def quarantine_bad_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows separately from those that would break PCA, and list the latter."""
    features = read_table(spark, data_dir, "feature_vectors")
    quarantined = quarantine_invalid_features(
        features, new_scratch_dir(spark, "screened")
    ).quarantine
    n_features = array_size("features").alias("n_features")
    return quarantined.select("path", "label", "reason", n_features)


QUARANTINE_BAD_VECTORS_SQL = f"""
    SELECT path, label, {_FAULT_SQL} AS reason, len(features)::INT AS n_features
    FROM feature_vectors
    WHERE reason IS NOT NULL
"""


def overwrite_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, overwrite it with its valid rows, and read back the result."""
    features = read_table(spark, data_dir, "feature_vectors")
    uri = new_scratch_dir(spark, "features")
    write_parquet(features, uri)
    return write_parquet(
        feature_table.filter_valid_vectors(features), uri, overwrite=True
    )


OVERWRITE_FEATURE_TABLE_SQL = USABLE_FEATURES_SQL


def legacy_layout_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows in the legacy Parquet list format and read them back."""
    features = read_table(spark, data_dir, "feature_vectors")
    return write_parquet(
        features, new_scratch_dir(spark, "legacy-features"), legacy_layout=True
    )


LEGACY_LAYOUT_EXPORT_SQL = "SELECT path, label, features FROM feature_vectors"


def vector_form_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid features as dense ML vectors, reload them, and cast them back to float32."""
    uri = new_scratch_dir(spark, "vector-features")
    vectors = read_valid_features(spark, data_dir).withColumn(
        "features", to_vector("features")
    )
    write_parquet(vectors, uri)
    return read_parquet(spark, uri).select(
        "path",
        "label",
        to_doubles("features").alias("vector_values"),
        to_floats("features").alias("features"),
    )


VECTOR_FORM_ROUNDTRIP_SQL = f"""
    SELECT path, label, features::DOUBLE[] AS vector_values, features FROM ({USABLE_FEATURES_SQL})
"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid features as CSV for external tools and read them back losslessly."""
    uri = new_scratch_dir(spark, "features-csv")
    write_csv(spread(read_valid_features(spark, data_dir)), uri, overwrite=True)
    csv_df = read_csv(spark, uri, "path string, label string, features string")
    return csv_df.withColumnRenamed("features", "features_text").withColumn(
        "features", from_text("features_text")
    )
