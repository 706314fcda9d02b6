"""Weighted MinHash using improved consistent weighted sampling (ICWS; Ioffe, 2010)."""

import numpy as np

from parcelpledge.llm.words import GOLDEN_GAMMA, mix64

# Features are sampled in batches so that their random variates fit in the CPU cache.
_FEATURE_BATCH_SIZE = 256


def sample(features: np.ndarray, weights: np.ndarray, n_samples: int) -> np.ndarray:
    """Draw ``n_samples`` hashed samples from distinct 64-bit features with positive weights.

    The probability that two sets agree on a sample is their weighted Jaccard similarity: the sum of
    the minimum weights divided by the sum of the maximum weights. A feature's random variates are
    derived from its hash, so they are identical across tasks and need no lookup table.
    """
    samples = np.zeros(n_samples, np.uint64)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    columns = np.arange(n_samples)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        uniform = _uniform_samples(features[batch], n_samples)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(weights[batch, None]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)

        min_rows = log_a.argmin(axis=0)
        is_new_min = log_a[min_rows, columns] < min_log_a
        selected_t = t[min_rows, columns].astype(np.int64).view(np.uint64)
        samples[is_new_min] = (features[batch][min_rows] + selected_t * GOLDEN_GAMMA)[
            is_new_min
        ]
        min_log_a[is_new_min] = log_a[min_rows, columns][is_new_min]
    return samples


def _uniform_samples(features: np.ndarray, n_samples: int) -> np.ndarray:
    """Generate five uniform variates in (0, 1) per feature and sample, three from each hash."""
    n_hashes = -(-5 * n_samples // 3)
    bits = mix64(
        features[:, None] + GOLDEN_GAMMA * np.arange(1, n_hashes + 1, dtype=np.uint64)
    )
    fields = np.hstack([(bits >> shift).astype(np.int32) for shift in (0, 21, 42)]) & (
        2**21 - 1
    )
    uniform = (fields[:, : 5 * n_samples].astype(np.float32) + 0.5) * np.float32(
        2.0**-21
    )
    return uniform.reshape(len(features), 5, n_samples).swapaxes(0, 1)
