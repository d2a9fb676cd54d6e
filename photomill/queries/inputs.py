"""Shared query inputs, as DataFrames and as SQL."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from photomill.errors import InsufficientDataError
from photomill.operators.corpus import labelled_photos
from photomill.operators.feature_table import (
    labelled_rows,
    split_held_out,
    filter_valid_vectors,
)
from photomill.operators.images import is_valid_image
from photomill.operators.networks import LayerStack
from photomill.sources.models import read_layers
from photomill.sources.tables import empty_table, read_table

Query = Callable[[SparkSession, str], DataFrame]


def photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image files eligible for featurization, with their labels."""
    return labelled_photos(read_table(spark, data_dir, "image_files"))


PHOTOS_SQL = """
    SELECT *, string_split(path, '/')[-2] AS label
    FROM image_files
    WHERE ends_with(path, '.jpg') AND length > 0 AND NOT regexp_matches(path, '(^|/)[._]')
"""


def read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded images whose byte length matches their dimensions."""
    return read_table(spark, data_dir, "decoded_images").filter(is_valid_image())


def load_full_network(spark: SparkSession, data_dir: str) -> LayerStack:
    """Load the collection's frozen network, including its classifier head."""
    return read_layers(read_table(spark, data_dir, "model_layers"))


def load_feature_network(spark: SparkSession, data_dir: str) -> LayerStack:
    """Load the collection's frozen network without its classifier head."""
    return load_full_network(spark, data_dir).up_to()


def read_valid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature rows whose vector consists of 1280 finite values."""
    return filter_valid_vectors(read_table(spark, data_dir, "feature_vectors"))


IS_USABLE_SQL = (
    "len(features) = 1280 AND len(list_filter(features, lambda v: isfinite(v))) = 1280"
)
USABLE_FEATURES_SQL = f"SELECT * FROM feature_vectors WHERE {IS_USABLE_SQL}"


def read_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the valid, labelled feature rows and split them into training and test sets."""
    return split_held_out(labelled_rows(read_valid_features(spark, data_dir)))


def empty_if_nothing_to_fit(schema: str) -> Callable[[Query], Query]:
    """Make a query return an empty DataFrame with `schema` if data is insufficient for fitting."""

    def decorator(query: Query) -> Query:
        @functools.wraps(query)
        def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, data_dir, *args, **kwargs)
            except InsufficientDataError:
                return empty_table(spark, schema)

        return wrapper

    return decorator
