"""Parquet and CSV sinks.

Every write creates a _SUCCESS marker and fails if the location exists, unless overwrite is enabled.
Even then, only previous Spark output can be overwritten.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from photomill.cluster import use_default_settings, settings, use_scan_settings
from photomill.functions.vectors import to_doubles, to_text
from photomill.sources.locations import escape_glob, require_safe_to_overwrite
from photomill.sources.tables import read_parquet

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}

# Let each task write to several partition directories concurrently to avoid sorting large rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# RFC 4180 quoting, with no whitespace trimming. Null is an empty field; an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so cap each file at about 90 MB for the usual vector dimension.
_CSV_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": 4096}

# Numeric text has few repeated sequences, so LZ77 matching is several times slower for no gain.
_GZIP_HUFFMAN_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.strategy": "HUFFMAN_ONLY",
}

# Spark's reader substitutes nullValue for empty fields, then parses any matching string as null.
# Using Unicode non-characters as the sentinel instead of the default keeps "" from becoming null.
_CSV_NULL = chr(0xFFFF) + chr(0xFFFE)

_ARRAYS_SCHEMA = "name string, shape array<bigint>, values array<double>"


def write_parquet(
    rows: DataFrame,
    uri: str,
    *,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
    legacy_layout: bool = False,
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    `legacy_layout` encodes lists for older Hive and Impala readers. Spark only supports this as a
    session config, so it is set for the duration of this write.
    """
    spark = rows.sparkSession
    format_settings = settings(spark, _LEGACY_PARQUET_CONF if legacy_layout else {})
    with use_scan_settings(spark), use_default_settings(
        spark, _CONCURRENT_WRITERS_CONF
    ), format_settings:
        _writer(rows, uri, overwrite).partitionBy(*partition_by).parquet(uri)
    return spark.read.schema(rows.schema).parquet(escape_glob(uri)).select(rows.columns)


def write_csv(
    rows: DataFrame, uri: str, *, overwrite: bool = False, gzip: bool = False
) -> None:
    """Write CSV files with headers, serializing vectors and arrays as ``[a,b,c]``."""
    csv_df = rows.select([_as_csv_field(*column) for column in rows.dtypes]).toDF(
        *rows.columns
    )
    options = (
        _CSV_DIALECT | _CSV_FILE_SIZE_OPTIONS | (_GZIP_HUFFMAN_OPTIONS if gzip else {})
    )
    with use_scan_settings(rows.sparkSession):
        _writer(csv_df, uri, overwrite).options(**options).csv(uri)


def read_csv(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """Read `write_csv` output, failing on any header or record that does not match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        escape_glob(uri),
        multiLine=True,
        nullValue=_CSV_NULL,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_arrays(
    spark: SparkSession, uri: str, arrays: Mapping[str, np.ndarray | float]
) -> None:
    """Write a fitted model's named arrays as a Parquet table with one row per array."""
    table = pa.table(
        {
            "name": list(arrays),
            "shape": pa.array(
                [np.shape(a) for a in arrays.values()], pa.list_(pa.int64())
            ),
            "values": [np.ravel(a).astype(np.float64) for a in arrays.values()],
        }
    )
    writer = _writer(spark.createDataFrame(table, _ARRAYS_SCHEMA), uri, overwrite=False)
    writer.option("parquet.enable.dictionary", False).parquet(uri)


def read_arrays(spark: SparkSession, uri: str) -> dict[str, np.ndarray]:
    """Collect `write_arrays` output. Its size depends on vector dimension, not photo count."""
    table = read_parquet(spark, uri, _ARRAYS_SCHEMA).toArrow()
    return {
        name.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for name, shape, values in zip(table["name"], table["shape"], table["values"])
    }


def _writer(rows: DataFrame, uri: str, overwrite: bool) -> DataFrameWriter:
    if overwrite:
        require_safe_to_overwrite(rows.sparkSession, uri)
    return rows.write.mode("overwrite" if overwrite else "error").options(
        **_SUCCESS_MARKER_OPTIONS
    )


def _as_csv_field(name: str, sql_type: str) -> Column:
    if sql_type == "vector":
        return to_text(to_doubles(name))
    return (
        to_text(col(name))
        if sql_type in ("array<float>", "array<double>")
        else col(name)
    )
