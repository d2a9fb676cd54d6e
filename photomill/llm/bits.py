"""64-bit masks represented as Spark signed longs."""

from collections.abc import Iterable

BITS = 64


def build_bitmask(positions: Iterable[int]) -> int:
    """Return the signed long with exactly the given bit positions set."""
    return sum(-(1 << i) if i == BITS - 1 else 1 << i for i in positions)
