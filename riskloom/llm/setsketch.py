"""SetSketch (Ertl, 2021): compact, mergeable sketches for estimating set similarity.

Each element generates a stream of points with exponentially distributed spacings, each assigned to
a random register. A register stores the quantized logarithm of its minimum point. The probability
that two sets match in a register approximates their Jaccard similarity, and the sketch of a union
is the register-wise maximum. A stream stops once it exceeds the largest register minimum, so a set
of ``n`` elements needs about ``n + m log m`` points for ``m`` registers rather than ``n * m``.
"""

import numpy as np

from riskloom.llm.batches import mix64

# Parameters from the paper for 16-bit registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_SET_BATCH_SIZE = 64
_SIMILARITY_GRID = np.linspace(0, 1, 101)


def sketch_sets(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Empty sets produce all zeros."""
    batches = (
        sets[start : start + _SET_BATCH_SIZE]
        for start in range(0, len(sets), _SET_BATCH_SIZE)
    )
    minima = np.concatenate(
        [_compute_register_minima(batch, num_registers) for batch in batches]
    )
    levels = np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, given one per row, into the sketch of their union."""
    return sketches.max(axis=0)


def estimate_similarity(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood Jaccard similarity and a z-score for each pair of sketches.

    The likelihood models the counts of greater, smaller and equal registers, given the sizes of
    the sets, which must be non-empty. The z-score is the square root of the likelihood-ratio
    statistic against the hypothesis that the similarity is at least ``threshold``.
    """
    num_greater = (left > right).sum(axis=1)
    num_smaller = (left < right).sum(axis=1)
    counts = (num_greater, num_smaller, right.shape[1] - num_greater - num_smaller)
    left_frac = (left_sizes / (left_sizes + right_sizes))[:, None]
    grid = np.append(_SIMILARITY_GRID, threshold)
    p_greater, p_smaller = (
        _prob_register_greater(frac - (1 - frac) * grid)
        for frac in (left_frac, 1 - left_frac)
    )
    log_likelihood = sum(
        count[:, None] * np.log(np.maximum(prob, 1e-9))
        for count, prob in zip(
            counts, (p_greater, p_smaller, 1 - p_greater - p_smaller)
        )
    )
    max_similarity = np.minimum(left_frac, 1 - left_frac) / np.maximum(
        left_frac, 1 - left_frac
    )
    log_likelihood[grid > max_similarity + 1e-9] = -np.inf
    log_ratio = log_likelihood.max(axis=1) - log_likelihood[:, grid >= threshold].max(
        axis=1
    )
    return grid[log_likelihood.argmax(axis=1)], np.sqrt(2 * log_ratio)


def _prob_register_greater(exclusive_frac: np.ndarray) -> np.ndarray:
    """Return the probability a set's register is greater, given its exclusive share of the union."""
    return -np.log1p(-exclusive_frac * (BASE - 1) / BASE) / np.log(BASE)


def _compute_register_minima(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    minima = np.full((len(sets), num_registers), np.inf)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        # Use the same strides for every set so an element's points are bitwise identical.
        steps = np.arange(num_drawn, num_drawn + 1 + num_drawn // 4, dtype=np.uint64)[
            :, None
        ]
        bits = mix64(elements + steps * _STREAM_STEP)
        registers = ((bits & np.uint64(0xFFFFFF)).view(np.int64) * num_registers) >> 24
        spacings = -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
        points = last_points + (spacings.cumsum(axis=0) if len(steps) > 1 else spacings)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * num_registers + registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_drawn += len(steps)
    return minima
