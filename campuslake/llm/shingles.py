"""Documents as sets of word shingles, each a 64-bit number."""

from __future__ import annotations

import numpy as np
import pandas as pd

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, width: int) -> np.ndarray:
    """Ascending distinct shingles of ``width`` words of a whole text, ASCII letters in lower case.

    Words are whatever stands between spaces and the controls tab to carriage
    return.  A text with fewer words is one shingle; without any it has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out * _ODD + hashes[i : len(hashes) - width + 1 + i])
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]
