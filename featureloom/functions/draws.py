"""Deterministic random sampling from hashed keys, so results don't depend on partitioning."""

from __future__ import annotations

import math

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finaliser."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def uniform_from_keys(keys: np.ndarray) -> np.ndarray:
    """Draw a uniform sample from the open interval (0, 1) for each uint64 key."""
    return ((splitmix64(keys) >> np.uint64(12)) + 0.5) / (1 << 52)


def poisson(keys: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Draw a Poisson sample for each key, using one positive mean per column of ``keys``."""
    samples = uniform_from_keys(keys)
    for mean in np.unique(means).tolist():
        half_width = 10 * math.isqrt(int(mean)) + 20
        support = np.arange(max(0, int(mean) - half_width), int(mean) + half_width)
        log_weights = np.append(0, np.cumsum(np.log(mean / support[1:])))
        cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
        samples[:, means == mean] = support[
            np.searchsorted(cum_weights / cum_weights[-1], samples[:, means == mean])
        ]
    return samples
