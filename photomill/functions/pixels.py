"""Channel reordering and resizing of individual images, for use inside tasks."""

import math
from functools import lru_cache

import numpy as np

# Red, green and blue channel indices for greyscale, BGR and BGRA images, keyed by channel count.
_RGB_CHANNELS = {1: (0, 0, 0), 3: (2, 1, 0), 4: (2, 1, 0)}

# Bicubic resampling: the Keys kernel's parameter and support, and the fixed-point weight scale.
_KEYS_A = -0.5
_KEYS_SUPPORT = 2
_WEIGHT_SCALE = 2.0**22

# Outputs per matrix product. A small band reads few inputs, avoiding most multiplications by zero.
_BAND_SIZE = 16

# Maximum samples upcast to float64 at a time, to limit memory usage for large photos.
_MAX_UPCAST_SAMPLES = 2**18


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Convert a greyscale, BGR or BGRA image to RGB. RGB input is converted to BGR."""
    return np.stack(
        [pixels[:, :, channel] for channel in _RGB_CHANNELS[pixels.shape[2]]], -1
    )


def resize(pixels: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """Resize an image to (height, width) with bicubic interpolation.

    The image is resampled horizontally, then vertically, and rounded to uint8 after each pass.
    Weights are multiples of 2^-22, so float64 sums are exact and identical on every machine.
    """
    height, width, channels = pixels.shape
    if (height, width) == size:
        return pixels
    columns = pixels.reshape(height, -1).T.reshape(width, -1)
    horizontal_pass = _resample(columns, size[1]).reshape(-1, height).T
    return _resample(np.ascontiguousarray(horizontal_pass), size[0]).reshape(
        *size, channels
    )


def _resample(matrix: np.ndarray, n_out: int) -> np.ndarray:
    """Resample a uint8 matrix along its first axis, rounding half up."""
    indices, weights = _compute_band_weights(len(matrix), n_out)
    doubled = np.empty((len(indices), _BAND_SIZE, matrix.shape[1]), np.int16)
    bands_per_chunk = max(
        _MAX_UPCAST_SAMPLES // (indices.shape[1] * matrix.shape[1]), 1
    )
    for start in range(0, len(indices), bands_per_chunk):
        bands = slice(start, start + bands_per_chunk)
        doubled[bands] = (2 * weights[bands]) @ matrix[indices[bands]].astype(
            np.float64
        )
    # Rounding needs only one fractional bit, and is much cheaper on small integers.
    rounded = (doubled.reshape(-1, matrix.shape[1])[:n_out] + 1) >> 1
    return rounded.clip(np.int16(0), np.int16(255)).astype(np.uint8)


@lru_cache(maxsize=256)
def _compute_band_weights(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's input indices within the kernel support, and its per-output weights."""
    scale = n_in / n_out
    filter_scale = max(scale, 1.0)
    out_indices = np.pad(np.arange(n_out), (0, -n_out % _BAND_SIZE), "edge").reshape(
        -1, _BAND_SIZE, 1
    )
    centres = (out_indices + 0.5) * scale
    starts = np.floor(centres[:, :1] - _KEYS_SUPPORT * filter_scale + 0.5).astype(int)
    indices = starts + np.arange(
        math.ceil((_BAND_SIZE - 1) * scale + 2 * _KEYS_SUPPORT * filter_scale)
    )
    weights = _keys_kernel((indices + 0.5 - centres) / filter_scale) * (
        (indices >= 0) & (indices < n_in)
    )
    weights /= weights.sum(axis=2, keepdims=True)
    weights = (
        np.trunc(weights * _WEIGHT_SCALE + np.copysign(0.5, weights)) / _WEIGHT_SCALE
    )
    return indices[:, 0].clip(0, n_in - 1), weights


def _keys_kernel(offsets: np.ndarray) -> np.ndarray:
    x = np.abs(offsets)
    inner = (_KEYS_A + 2) * x**3 - (_KEYS_A + 3) * x**2 + 1
    outer = _KEYS_A * (x**3 - 5 * x**2 + 8 * x - 4)
    return np.select([x < 1, x < _KEYS_SUPPORT], [inner, outer], 0.0)
