"""Hashed byte n-grams (subwords) of whole texts and linear scores over them."""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 16
LENGTHS = (3, 4)
_FACTORS = {3: 0x9E3779B1, 4: 0x85EBCA6B}


def gram_buckets(flat: np.ndarray, length: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte but the last few."""
    n = max(0, len(flat) - length + 1)
    code = np.zeros(n, np.uint32)
    for i in range(length):
        code |= flat[i:i + n].astype(np.uint32) << np.uint32(8 * i)
    code *= np.uint32(_FACTORS[length])
    return code >> np.uint32(32 - BUCKET_BITS)


def gram_counts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one text and the share of its n-grams in each."""
    found = np.concatenate([gram_buckets(text, length) for length in LENGTHS])
    buckets, counts = np.unique(found, return_counts=True)
    return buckets, (counts / max(1, len(found))).astype(np.float32)


def mean_scores(flat: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Per text, the mean row of ``table`` over all its n-grams (zero if it has none)."""
    total = np.zeros((len(offsets) - 1, table.shape[1]))
    count = np.zeros(len(offsets) - 1)
    columns = [np.ascontiguousarray(c, np.float32) for c in table.T]
    for length in LENGTHS:
        buckets = gram_buckets(flat, length)
        first = np.minimum(offsets[:-1], len(buckets))
        last = np.minimum(np.maximum(offsets[1:] - length + 1, first), len(buckets))
        full = last > first
        edges = np.stack((first[full], last[full]), axis=1).ravel()
        count += last - first
        for i, column in enumerate(columns):
            if len(edges):
                values = np.append(column[buckets], np.float32(0))
                total[full, i] += np.add.reduceat(values, edges)[::2]
    return total / np.maximum(count, 1)[:, None]
