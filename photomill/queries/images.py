"""Queries that decode, preprocess and profile images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from photomill.cluster import new_scratch_dir, spread
from photomill.operators import images
from photomill.queries.inputs import photos, read_valid_images
from photomill.sources.sinks import write_parquet
from photomill.sources.tables import read_table, read_tables

# Root of the directory tree listed in the source_entries table.
LISTING_ROOT = "file:/data/train"

_MEAN_COLOUR_COLUMNS = [f"mean_{colour}" for colour in images.COLOURS]

_IS_VALID_SQL = """
    height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
    AND octet_length(data) = height::HUGEINT * width * n_channels
"""

_LOCATED_IMAGES_SQL = """
    SELECT *, string_split(path, '/')[-2] AS label
    FROM (
        SELECT *, CASE
            WHEN NOT contains(regexp_replace(origin, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
            THEN regexp_replace(url_decode(replace(origin, '+', '%2B')), '^file:///', 'file:/')
        END AS path
        FROM decoded_images
    )
"""


def decode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and write all photos, returning dimensions and mean colour; -1 marks a failure."""
    decoded = images.decode(spread(photos(spark, data_dir).select("path", "content")))
    stored = write_parquet(
        images.with_mean_colour(decoded), new_scratch_dir(spark, "decoded")
    )
    return stored.select("path", "height", "width", "n_channels", *_MEAN_COLOUR_COLUMNS)


def check_corpus_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a preflight report of photos that are not 100x100 colour images."""
    issues = images.find_image_issues(spread(photos(spark, data_dir)))
    return write_parquet(issues, new_scratch_dir(spark, "image-problems"))


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid images stretched to the network's 224x224 input and return their checksums."""
    resized = images.resize(spread(read_valid_images(spark, data_dir)))
    stored = write_parquet(resized, new_scratch_dir(spark, "resized"))
    return stored.select("origin", "pixels_sha256", "sum_red", "sum_green", "sum_blue")


def normalize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid images as RGB tensors normalized to [-1, 1] and return tensor statistics."""
    tensors = images.normalize(spread(read_valid_images(spark, data_dir)))
    n_values = (col("height") * col("width") * 3).alias("n_values")
    return write_parquet(tensors, new_scratch_dir(spark, "tensors")).select(
        "origin",
        "height",
        "width",
        n_values,
        "min_value",
        "max_value",
        *_MEAN_COLOUR_COLUMNS,
        "weighted_mean",
    )


def image_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile decoded images by dimensions and channel count to inform preprocessing."""
    return images.shape_profile(read_table(spark, data_dir, "decoded_images"))


IMAGE_SHAPE_PROFILE_SQL = f"""
    SELECT
        height, width, n_channels,
        count(*) AS n_images,
        count(*) FILTER ({_IS_VALID_SQL}) AS n_valid,
        coalesce(sum(octet_length(data)), 0)::BIGINT AS total_bytes
    FROM decoded_images
    GROUP BY height, width, n_channels
"""


def label_colour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute colour mean and dispersion per class, which also exposes swapped channels."""
    decoded = read_table(spark, data_dir, "decoded_images")
    return images.colour_profile(images.with_path_and_label(decoded))


def match_origins_to_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded image's normalized path, label and presence in the source listing."""
    decoded, entries = read_tables(spark, data_dir, "decoded_images", "source_entries")
    return images.match_to_listing(decoded, entries, LISTING_ROOT)


MATCH_ORIGINS_TO_LISTING_SQL = f"""
    WITH files AS (
        SELECT *, '{LISTING_ROOT}/' || if(folder = '', '', folder || '/') || entry_name AS path
        FROM source_entries
        WHERE NOT is_dir
    )
    SELECT origin, path, label, entry_name IS NOT NULL AS listed, size_bytes
    FROM ({_LOCATED_IMAGES_SQL}) LEFT JOIN files USING (path)
"""
