"""Network input preprocessing: channel ordering and pixel normalisation."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

Triple = tuple[float, float, float]


@dataclass(frozen=True)
class Preprocessing:
    """Normalise each pixel value v as ``(v / divisor - mean) / deviation``.

    Means and standard deviations are given in the network's `channel_order`, RGB or BGR.
    """

    channel_order: str
    divisor: float
    mean: Triple
    deviation: Triple

    def __post_init__(self):
        params = [self.divisor, *self.mean, *self.deviation]
        is_well_formed = (
            len(self.mean) == len(self.deviation) == 3 and np.isfinite(params).all()
        )
        has_nonzero_divisors = self.divisor and all(self.deviation)
        if not (
            is_well_formed
            and has_nonzero_divisors
            and self.channel_order in ("RGB", "BGR")
        ):
            raise ValueError(f"This is no known kind of preprocessing: {self}")

    def __call__(self, rgb: np.ndarray) -> np.ndarray:
        """Convert an RGB image or batch with values in [0, 255] to a normalised float32 tensor."""
        tensor = (rgb if self.channel_order == "RGB" else rgb[..., ::-1]).astype(
            np.float32, "C"
        )
        # Operate on whole image rows, since NumPy is slow to broadcast a three-element array.
        width = rgb.shape[-2]
        rows = tensor.reshape(-1, 3 * width)
        rows /= self.divisor
        rows -= np.tile(np.float32(self.mean), width)
        if set(self.deviation) != {1}:
            rows /= np.tile(np.float32(self.deviation), width)
        return tensor

    @classmethod
    def measure(cls, preprocess_fn: Callable[[np.ndarray], np.ndarray]) -> Self:
        """Infer the parameters of a framework's preprocessing function for RGB batches.

        Raises ValueError if the function does more than reorder, shift and scale the channels.
        """
        probe_batch = np.array(
            [[[[0, 0, 0], [255, 255, 255], [200, 90, 30]]]], np.uint8
        )
        expected = np.asarray(preprocess_fn(probe_batch.astype(np.float32)), np.float64)
        black, white, _ = expected[0, 0]
        std = 255 / (white - black)
        for order in ("RGB", "BGR"):
            candidate = cls(
                order, 1.0, tuple((-black * std).tolist()), tuple(std.tolist())
            )
            if np.allclose(candidate(probe_batch), expected, atol=1e-4):
                return candidate
        raise ValueError(
            "The function does more than reorder, shift and scale the channels"
        )


SYMMETRIC = Preprocessing("RGB", 127.5, (1, 1, 1), (1, 1, 1))

# Common preprocessing conventions. "standardised" and "centred_bgr" use ImageNet statistics.
PRESETS = {
    "symmetric": SYMMETRIC,
    "standardised": Preprocessing(
        "RGB", 255, (0.485, 0.456, 0.406), (0.229, 0.224, 0.225)
    ),
    "centred_bgr": Preprocessing("BGR", 1, (103.939, 116.779, 123.68), (1, 1, 1)),
    "unit": Preprocessing("RGB", 255, (0, 0, 0), (1, 1, 1)),
    "raw": Preprocessing("RGB", 1, (0, 0, 0), (1, 1, 1)),
}
