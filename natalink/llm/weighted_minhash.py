"""Weighted Jaccard similarity and MinHash by improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from natalink.llm.text import GOLDEN_GAMMA, mix64

_POOL_BITS = 20
_ELEMENTS_PER_BATCH = 1024


def weighted_jaccard(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the sum of per-key minimum weights over the sum of maximums. Keys must be sorted."""
    indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    intersection = np.minimum(weights, other_weights[indices])[
        other_keys[indices] == keys
    ].sum(dtype=float)
    return intersection / (
        weights.sum(dtype=float) + other_weights.sum(dtype=float) - intersection
    )


def weighted_minhash_signature(
    keys: np.ndarray, weights: np.ndarray, samples: int, seed: int
) -> np.ndarray:
    """Compute the MinHash signature of a non-empty set of hashed keys with positive weights.

    The per-sample collision probability of two sets equals their weighted Jaccard similarity.
    """
    rates, log_costs, shifts = _generate_random_pools(samples, seed)
    sample_indices = np.arange(samples)
    min_scores = np.full(samples, np.inf, np.float32)
    signature = np.zeros(samples, np.uint64)
    for start in range(0, len(keys), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        pool_offsets = keys[batch] & ((1 << _POOL_BITS) - 1)
        rate = rates[pool_offsets]
        shift = shifts[pool_offsets]
        level = np.floor(np.log(weights[batch])[:, None] / rate + shift)
        log_score = log_costs[pool_offsets] - rate * (level - shift + 1)
        min_indices = log_score.argmin(axis=0)
        score = log_score[min_indices, sample_indices]
        level = level[min_indices, sample_indices].astype(np.int64)
        hashes = mix64(keys[batch][min_indices] + GOLDEN_GAMMA * level.view(np.uint64))
        signature = np.where(score < min_scores, hashes, signature)
        min_scores = np.minimum(score, min_scores)
    return signature


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket per signature and band, salted by position to keep bands separate."""
    positions = np.arange(signatures.shape[1], dtype=np.uint64)
    hashes = mix64(signatures + GOLDEN_GAMMA * positions).reshape(
        len(signatures), n_bands, -1
    )
    return hashes.sum(axis=2).view(np.int64)


@lru_cache(maxsize=1)
def _generate_random_pools(samples: int, seed: int) -> tuple[np.ndarray, ...]:
    """Generate pools of Gamma(2, 1), log Gamma(2, 1) and uniform variates.

    Each key reads consecutive values from each pool, one per sample, starting at an offset derived
    from its hash. This is much faster than seeding a generator for each key.
    """
    pool_size = (1 << _POOL_BITS) + samples
    counter = np.arange(pool_size, dtype=np.uint64)

    def draw_uniform(stream_id: int) -> np.ndarray:
        initial_state = mix64(np.array([(5 * seed + stream_id) % 2**64], np.uint64))
        return ((mix64(initial_state + GOLDEN_GAMMA * counter) >> 12) + 0.5) / 2**52

    rates = -np.log(draw_uniform(0) * draw_uniform(1))
    log_costs = np.log(-np.log(draw_uniform(2) * draw_uniform(3)))
    pools = rates, log_costs, draw_uniform(4)
    return tuple(
        sliding_window_view(pool.astype(np.float32), samples) for pool in pools
    )
