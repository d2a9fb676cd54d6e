"""Schemas and readers for a photo collection's Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from photomill.errors import SchemaMismatchError
from photomill.functions.decoding import IMAGE_FIELDS
from photomill.functions.vectors import to_doubles
from photomill.sources.locations import child, escape_glob

FILE_FIELDS = "path string, modification_time timestamp, length bigint, content binary"

SCHEMAS = {
    "image_files": FILE_FIELDS,
    "image_uploads": f"upload_id bigint, {FILE_FIELDS}, received_at timestamp",
    "source_entries": (
        "folder string, entry_name string, is_dir boolean, size_bytes bigint, "
        "modification_time timestamp"
    ),
    "class_folders": "label string, created_at timestamp",
    "bucket_writes": (
        "write_id bigint, object_key string, size_bytes bigint, last_modified timestamp, "
        "received_at timestamp"
    ),
    "decoded_images": f"origin string, {IMAGE_FIELDS}",
    "feature_vectors": "path string, label string, features array<float>",
    "query_photos": "photo_id bigint, taken_at timestamp, features array<float>",
    "model_layers": (
        "layer_no bigint, layer_name string, kind string, stride int, activation string, "
        "shape array<int>, weights array<float>, bias array<float>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Required feature table columns and their allowed types.
_FEATURE_TYPES = {
    "path": ("string",),
    "label": ("string",),
    "features": ("array<float>", "array<double>", "vector"),
}


def table_uri(data_dir: str, name: str) -> str:
    """Return the URI of the named table under `data_dir`."""
    return child(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, uri: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet table, inferring the schema unless one is provided."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob(uri))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return read_parquet(spark, table_uri(data_dir, name), SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_features(spark: SparkSession, uri: str) -> DataFrame:
    """Read a feature table and validate its schema, converting ``features`` to an array."""
    df = read_parquet(spark, uri)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {' or '.join(allowed_types)}"
        for name, allowed_types in _FEATURE_TYPES.items()
        if actual_types.get(name) not in allowed_types
    ]
    if mismatches:
        raise SchemaMismatchError(f"{uri} is no feature table: {'; '.join(mismatches)}")
    if actual_types["features"] == "vector":
        return df.withColumn("features", to_doubles("features"))
    return df


def table_from_columns(
    spark: SparkSession, schema: str, *columns: Sequence
) -> DataFrame:
    """Create a DataFrame from in-memory sequences, one per column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
