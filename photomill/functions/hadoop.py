"""List and read files on executors through the session's Hadoop file systems.

These functions can access any storage that Spark can, with the same settings and credentials.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis, when
from pyspark.sql.types import StructType

from photomill.functions.java import new_java_object, read_java_source

_LISTING_SCHEMA = (
    "folder string, entry_name string, is_dir boolean, size bigint, millis bigint"
)


def list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    """List the entries of each ``folder`` under `root`, a qualified URI with a trailing slash."""
    paths_df = folders_df.select(lit(root).alias("root"), "folder")
    return _apply_java_function(
        paths_df, "flatMap", "ListFolder", StructType.fromDDL(_LISTING_SCHEMA)
    ).select(
        "folder",
        "entry_name",
        "is_dir",
        when(~col("is_dir"), col("size")).alias("size_bytes"),
        timestamp_millis("millis").alias("modification_time"),
    )


def fetch_files(df: DataFrame, uri: Column, output_col: str) -> DataFrame:
    """Append the contents of the file at `uri` as a binary column; null for a null URI."""
    passthrough_df = df.drop(output_col)
    schema = StructType(list(passthrough_df.schema)).add(output_col, "binary")
    with_uri_df = df.select(*passthrough_df.columns, uri.alias(output_col))
    return _apply_java_function(with_uri_df, "mapPartitions", "FetchFiles", schema)


def _apply_java_function(
    df: DataFrame, method: str, class_name: str, schema: StructType
) -> DataFrame:
    spark = df.sparkSession
    spark_package = spark._jvm.org.apache.spark
    java_session = spark._jsparkSession
    java_function = new_java_object(spark, *read_java_source(class_name))
    hadoop_conf = java_session.sessionState().newHadoopConf()
    java_function.configure(spark_package.util.SerializableConfiguration(hadoop_conf))
    encoder = spark_package.sql.Encoders.row(java_session.parseDataType(schema.json()))
    return DataFrame(getattr(df._jdf, method)(java_function, encoder), spark)
