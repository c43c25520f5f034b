"""Rolling hashes over byte arrays, for all positions at once."""

from __future__ import annotations

from functools import cache

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93
_INVERSE = pow(_STEP, -1, 1 << 64)
#: A random-looking 64-bit value for each byte.
_BYTE = np.array([(i + 1) * 0x2545F4914F6CDD1D % (1 << 64) ^ (i + 7) * 0xC2B2AE3D27D4EB4F % (1 << 64) for i in range(256)], np.uint64)


_KEPT = 1 << 18


@cache
def _kept_powers(base: int) -> np.ndarray:
    return _powers(base, _KEPT + 1)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; those of texts of usual length are computed once."""
    if n <= _KEPT:
        return _kept_powers(base)[:n]
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Prefix sums of a polynomial over the bytes; any stretch's hash is then two look-ups."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers(_STEP, n), out=self.sums[1:])
        self.back = _powers(_INVERSE, n + 1)

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes that start at each position."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.back) - size])

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each ``start`` up to its ``end``."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))
