"""Decoding, validation, resizing and profiling of image tables.

An image table has the columns of Spark's image source: ``height, width, n_channels, mode, data``,
with one byte per sample in greyscale, BGR or BGRA order.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    nullif,
    sqrt,
    struct,
    try_multiply,
    when,
)

from photomill.defaults import BATCH_SIZE, INPUT_SIZE, PHOTO_SIZE
from photomill.functions import pixels
from photomill.functions.decoding import IMAGE_FIELDS, decode_image
from photomill.functions.paths import entry_path, decode_origin_uri, parent_label
from photomill.functions.preprocessing import SYMMETRIC
from photomill.functions.reporting import sum_or_zero
from photomill.operators.rowwise import with_computed_columns
from photomill.sources.tree import with_bytes

IMAGE_COLUMNS = ["height", "width", "n_channels", "mode", "data"]
COLOURS = ("red", "green", "blue")

# OpenCV type code for three 8-bit channels (CV_8UC3).
_BGR_MODE = 16


def decode(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the image columns. Undecodable files get dimensions of -1."""
    image = decode_image(files.sparkSession, "content")
    # Use a generator so the decoder runs once per row, even if downstream filters use its fields.
    return with_bytes(files).select("*", inline(array(image))).drop("content")


def is_valid_image() -> Column:
    """Return a predicate that checks the dimensions are valid and match the data length."""
    height = col("height")
    width = col("width")
    channels = col("n_channels")
    n_samples = try_multiply(height.cast("bigint") * width, channels)
    return (
        (height > 0)
        & (width > 0)
        & channels.isin(1, 3, 4)
        & (length("data") == n_samples)
    )


def decode_failure_reason() -> Column:
    """Return ``undecodable``, ``too_large`` (over Spark's 2 GB limit), or null on success."""
    return when(col("height") < 0, "undecodable").when(~is_valid_image(), "too_large")


def valid_image() -> Column:
    """Return the image as a struct for `rgb_arrays`, or null if it is invalid."""
    return when(is_valid_image(), struct("height", "width", "n_channels", "data"))


def rgb_arrays(images: pa.StructArray) -> Iterator[np.ndarray]:
    """Yield each `valid_image` struct as an RGB array. Runs on executors."""
    for *shape, data in zip(*(field.to_pylist() for field in images.flatten())):
        yield pixels.to_rgb(np.frombuffer(data, np.uint8).reshape(shape))


def resize(images: DataFrame, size: tuple[int, int] = INPUT_SIZE) -> DataFrame:
    """Resize valid images to `size`, ignoring aspect ratio, and return a BGR image table.

    The result includes the channel sums and the SHA-256 of the RGB bytes, so runs can be compared
    without reading the pixels.
    """

    def resize_image(rgb: np.ndarray) -> tuple:
        result = pixels.resize(rgb, size)
        bgr = pixels.to_rgb(result).tobytes()
        return (
            *size,
            3,
            _BGR_MODE,
            bgr,
            hashlib.sha256(result).hexdigest(),
            *_channel_sums(result),
        )

    schema = f"{IMAGE_FIELDS}, pixels_sha256 string, {_colour_fields('sum', 'bigint')}"
    return _map_images(images.filter(is_valid_image()), resize_image, schema)


def normalize(images: DataFrame) -> DataFrame:
    """Replace each valid image's pixels with a flat RGB ``tensor`` in [-1, 1] and its ``shape``.

    Also adds the min, max, channel means and a position-weighted mean that detects reordering.
    """

    def normalize_image(rgb: np.ndarray) -> tuple:
        tensor = SYMMETRIC(rgb).ravel()
        means = [tensor[channel::3].mean(dtype=np.float64) for channel in range(3)]
        weights = np.arange(1.0, tensor.size + 1)
        weighted_mean = tensor @ weights / weights.sum()
        return (
            rgb.shape,
            tensor,
            float(tensor.min()),
            float(tensor.max()),
            *means,
            weighted_mean,
        )

    schema = (
        "shape array<int>, tensor array<float>, min_value double, max_value double, "
        f"{_colour_fields('mean', 'double')}, weighted_mean double"
    )
    tensors = _map_images(images.filter(is_valid_image()), normalize_image, schema)
    return tensors.drop("n_channels", "mode", "data")


def with_mean_colour(images: DataFrame) -> DataFrame:
    """Add each image's mean red, green and blue values (0 to 255), or nulls if it is invalid."""

    def compute_channel_means(rgb: np.ndarray) -> tuple:
        return tuple(total / (rgb.size // 3) for total in _channel_sums(rgb))

    return _map_images(images, compute_channel_means, _colour_fields("mean", "double"))


def colour_profile(images: DataFrame) -> DataFrame:
    """Compute each channel's mean and population standard deviation over all pixels, per label.

    Images are reduced to integer sums on the map side, so the result is exact and no pixel data
    is shuffled.
    """

    def compute_pixel_sums(rgb: np.ndarray) -> tuple:
        return (
            rgb.size // 3,
            *_channel_sums(rgb),
            *_channel_sums(rgb.astype(np.uint16) ** 2),
        )

    def sum_as_decimal(column: str) -> Column:
        return F.sum(col(column).cast("decimal(20,0)"))

    n = F.sum("n_pixels")
    means, stddevs = [], []
    for colour in COLOURS:
        total = sum_as_decimal(f"sum_{colour}")
        sum_squares = sum_as_decimal(f"squares_{colour}")
        means.append((total.cast("double") / n).alias(f"mean_{colour}"))
        stddevs.append(
            (sqrt(n * sum_squares - total * total) / n).alias(f"sd_{colour}")
        )

    schema = f"n_pixels bigint, {_colour_fields('sum', 'bigint')}, {_colour_fields('squares', 'bigint')}"
    labelled = images.filter(is_valid_image() & isnotnull("label"))
    return (
        _map_images(labelled, compute_pixel_sums, schema)
        .groupBy("label")
        .agg(count("*").alias("n_images"), n.alias("n_pixels"), *means, *stddevs)
    )


def shape_profile(images: DataFrame) -> DataFrame:
    """Count images, valid images and total bytes for each image shape."""
    return images.groupBy("height", "width", "n_channels").agg(
        count("*").alias("n_images"),
        count_if(is_valid_image()).alias("n_valid"),
        sum_or_zero(length("data")).alias("total_bytes"),
    )


def find_image_issues(
    photos: DataFrame, expected_size: tuple[int, int] = PHOTO_SIZE
) -> DataFrame:
    """Report the first issue for each photo that is not a colour image of the expected size."""
    height = col("height")
    width = col("width")
    channels = col("n_channels")
    issue = (
        when(height < 0, "undecodable")
        .when(channels == 1, "grey")
        .when(channels == 4, "alpha")
        .when((height != expected_size[0]) | (width != expected_size[1]), "size")
    )
    dimensions = [nullif(name, lit(-1)).alias(name) for name in ("height", "width")]
    checked = decode(photos).select(
        "path", "label", issue.alias("problem"), *dimensions
    )
    return checked.filter(isnotnull("problem"))


def with_path_and_label(images: DataFrame) -> DataFrame:
    """Add the decoded ``path`` and the ``label`` derived from each image's ``origin`` URI."""
    return images.withColumn("path", decode_origin_uri()).withColumn(
        "label", parent_label()
    )


def match_to_listing(images: DataFrame, listing: DataFrame, root: str) -> DataFrame:
    """Left join images to the file listing of `root`, adding a ``listed`` flag and file size."""
    files = listing.filter(~col("is_dir")).select(
        entry_path(root).alias("path"), lit(True).alias("listed"), "size_bytes"
    )
    return (
        with_path_and_label(images.select("origin"))
        .join(files, "path", "left")
        .select(
            "origin", "path", "label", isnotnull("listed").alias("listed"), "size_bytes"
        )
    )


def _map_images(
    images: DataFrame, image_fn: Callable[[np.ndarray], tuple], schema: str
) -> DataFrame:
    def process_batch(batch: pa.StructArray) -> list[tuple]:
        return list(zip(*map(image_fn, rgb_arrays(batch))))

    return with_computed_columns(
        images, valid_image(), lambda: process_batch, schema, BATCH_SIZE
    )


def _channel_sums(rgb: np.ndarray) -> list[int]:
    return rgb.sum(axis=0, dtype=np.int64).sum(axis=0).tolist()


def _colour_fields(prefix: str, sql_type: str) -> str:
    return ", ".join(f"{prefix}_{colour} {sql_type}" for colour in COLOURS)
