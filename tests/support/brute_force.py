"""Brute-force reference implementations that share no code with the library."""

import functools
import math
import tempfile
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from tests.support.compare import stored_rows


def label_from_path(path: str) -> str | None:
    return path.split("/")[-2] if "/" in path else None


def is_photo(row: dict) -> bool:
    is_visible = not any(
        segment.startswith((".", "_")) for segment in row["path"].split("/")
    )
    return row["path"].endswith(".jpg") and row["length"] > 0 and is_visible


def pixel_samples(row: dict) -> np.ndarray | None:
    """Return the pixel array of a decoded image row, or None if the row is invalid."""
    shape = row["height"], row["width"], row["n_channels"]
    if None in shape or min(shape) < 1 or shape[2] not in (1, 3, 4):
        return None
    if len(row["data"] or b"") != math.prod(shape):
        return None
    return np.frombuffer(row["data"], np.uint8).reshape(shape)


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    return pixels.repeat(3, axis=2) if pixels.shape[2] == 1 else pixels[:, :, 2::-1]


def valid_images(data_dir: str) -> dict[str, np.ndarray]:
    images = {
        row["origin"]: pixel_samples(row)
        for row in stored_rows(data_dir, "decoded_images")
    }
    return {
        origin: to_rgb(pixels)
        for origin, pixels in images.items()
        if pixels is not None
    }


@functools.cache
def decoded_contents(
    spark: SparkSession, data_dir: str
) -> dict[bytes, np.ndarray | None]:
    """Decode all files and uploads with Spark's image source, returning pixels keyed by content."""
    rows = stored_rows(data_dir, "image_files") + stored_rows(data_dir, "image_uploads")
    contents = sorted({row["content"] for row in rows if row["content"]})
    with tempfile.TemporaryDirectory() as tmp_dir:
        for index, content in enumerate(contents):
            Path(tmp_dir, str(index)).write_bytes(content)
        images_df = spark.read.format("image").load(tmp_dir).select("image.*")
        decoded = (
            images_df.withColumnRenamed("nChannels", "n_channels").toArrow().to_pylist()
        )
    return {
        contents[int(Path(row["origin"]).name)]: pixel_samples(row) for row in decoded
    }


@functools.cache
def _integer_weights(n_in: int, n_out: int) -> np.ndarray:
    """Compute fixed-point bicubic weights (units of 2^-22) using exact rational arithmetic."""

    def kernel(x: Fraction) -> Fraction:
        if x < 1:
            return (3 * x**3 - 5 * x**2 + 2) / 2
        return (-(x**3) + 5 * x**2 - 8 * x + 4) / 2 if x < 2 else Fraction(0)

    scale = Fraction(n_in, n_out)
    half = Fraction(1, 2)
    radius = math.ceil(3 * max(scale, 1))
    weights = np.zeros((n_out, n_in))
    for i in range(n_out):
        centre = (i + half) * scale
        window = range(max(int(centre) - radius, 0), min(int(centre) + radius, n_in))
        raw_weights = [kernel(abs(j + half - centre) / max(scale, 1)) for j in window]
        scaled_weights = [weight * 2**22 / sum(raw_weights) for weight in raw_weights]
        weights[i, window] = [
            math.copysign(math.floor(abs(v) + half), v) for v in scaled_weights
        ]
    return weights


def resize(pixels: np.ndarray, size: tuple[int, int] = (224, 224)) -> np.ndarray:
    for axis in (1, 0):
        weights = _integer_weights(pixels.shape[axis], size[axis])
        sums = np.tensordot(weights, pixels, (1, axis)).astype(np.int64)
        pixels = np.moveaxis((sums + 2**21) >> 22, 0, axis).clip(0, 255)
    return pixels.astype(np.uint8)


@functools.cache
def _read_layers(data_dir: str) -> list[dict]:
    rows = sorted(
        stored_rows(data_dir, "model_layers"), key=lambda row: row["layer_no"]
    )
    return [
        row | {"weights": np.reshape(row["weights"], row["shape"] or 0)} for row in rows
    ]


def network_output(
    data_dir: str,
    pixels: np.ndarray,
    output_layer: str = "pool",
    prepare=lambda v: v / 127.5 - 1,
) -> np.ndarray:
    """Run a float64 forward pass on RGB pixels and return the named layer's flattened output."""
    x = prepare(resize(pixels))
    for layer in _read_layers(data_dir):
        weights, stride = layer["weights"], layer["stride"]
        if layer["kind"] == "conv":
            n = (len(x) - len(weights)) // stride + 1
            offsets = np.ndindex(weights.shape[:2])
            x = (
                sum(x[i::stride, j::stride][:n, :n] @ weights[i, j] for i, j in offsets)
                + layer["bias"]
            )
        elif layer["kind"] == "mean":
            x = x.mean(axis=(0, 1))
        else:
            x = x @ weights + layer["bias"]
        if layer["activation"] == "relu6":
            x = np.minimum(np.maximum(x, 0), 6)
        elif layer["activation"] == "softmax":
            x = np.exp(x) / np.exp(x).sum()
        if layer["layer_name"] == output_layer:
            return x.ravel()
    raise KeyError(output_layer)


@functools.cache
def features_of(spark: SparkSession, data_dir: str, content: bytes | None) -> dict:
    """Return the feature columns for a file's content; both are None if it cannot be decoded."""
    pixels = decoded_contents(spark, data_dir).get(content)
    if pixels is None:
        return {"features": None, "feature_norm": None}
    features = network_output(data_dir, to_rgb(pixels))
    return {"features": features, "feature_norm": np.linalg.norm(features)}


def expected_feature_rows(
    spark: SparkSession, data_dir: str, files: list[dict], *columns: str
) -> list[dict]:
    """Return `columns` plus the feature columns for each decodable photo in `files`."""
    photos = [
        row | {"label": label_from_path(row["path"])} for row in files if is_photo(row)
    ]
    rows = [
        {name: row[name] for name in columns}
        | features_of(spark, data_dir, row["content"])
        for row in photos
    ]
    return [row for row in rows if row["features"] is not None]


@functools.cache
def usable(
    data_dir: str,
    name: str = "feature_vectors",
    column: str = "features",
    width: int = 1280,
) -> list[dict]:
    raw_rows = stored_rows(data_dir, name)
    rows = [row | {column: np.array(row[column] or [], float)} for row in raw_rows]
    return [
        row
        for row in rows
        if len(row[column]) == width and np.isfinite(row[column]).all()
    ]


def matrix(rows: list[dict], column: str = "features") -> np.ndarray:
    return np.array([row[column] for row in rows])


def split(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split rows into training and held-out sets by path."""
    held_out = [row for row in rows if "/test/" in row["path"]]
    return [row for row in rows if "/test/" not in row["path"]], held_out


def labelled(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["label"] is not None]


def vectors_by_label(rows: list[dict]) -> dict[str, np.ndarray]:
    groups = defaultdict(list)
    for row in labelled(rows):
        groups[row["label"]].append(row["features"])
    return {label: np.array(vectors) for label, vectors in groups.items()}


def pca(vectors: np.ndarray, k: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues and the top `k` sign-normalised components (as rows), using SVD."""
    _, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    components = np.array([row * np.sign(row[np.abs(row).argmax()]) for row in vt[:k]])
    return singular_values**2 / (len(vectors) - 1), components


def projected(rows: list[dict], components: np.ndarray) -> list[dict]:
    return [
        row | {"features": (components * row["features"]).sum(axis=1)} for row in rows
    ]


def rank_by_distance(
    query: np.ndarray, targets: dict[str, np.ndarray]
) -> list[tuple[float, str]]:
    """Sort targets by distance, then by name. Python's string order matches UTF-8 byte order."""
    distances = np.linalg.norm(np.array(list(targets.values())) - query, axis=1)
    return sorted(zip(distances.tolist(), targets))


def nearest_mean_accuracy(training: list[dict], held_out: list[dict]) -> float:
    centroids = {
        label: vectors.mean(axis=0)
        for label, vectors in vectors_by_label(training).items()
    }
    return np.mean(
        [
            rank_by_distance(row["features"], centroids)[0][1] == row["label"]
            for row in held_out
        ]
    )


def rank_error(values: np.ndarray, estimate: float, quantile: float) -> float:
    """Return the minimum rank error of a quantile estimate, which must occur in `values`."""
    assert estimate in values
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    return max(min_rank - quantile * len(values), quantile * len(values) - max_rank, 0)


def variance_per_label(rows: list[dict], k: int) -> list[dict]:
    result = []
    for label, vectors in vectors_by_label(rows).items():
        if np.ptp(vectors, axis=0).any():
            eigenvalues, _ = pca(vectors)
            result.append(
                {
                    "label": label,
                    "n_rows": len(vectors),
                    "variance_sum": eigenvalues.sum(),
                    "first_ratio": eigenvalues[0] / eigenvalues.sum(),
                    "kept_variance": eigenvalues[:k].sum() / eigenvalues.sum(),
                }
            )
    return result
