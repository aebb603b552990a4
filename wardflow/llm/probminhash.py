"""Probability Jaccard similarity of weighted sets (Moulton and Jiang, 2018), and ProbMinHash (Ertl, 2020).

A weighted set is a pair of arrays: its distinct elements, as sorted 64-bit hashes, and their weights.
"""

import math

import numpy as np

from wardflow.llm.words import GOLDEN_RATIO_64, mix64

WeightedSet = tuple[np.ndarray, np.ndarray]


def compute_signature(weighted_set: WeightedSet, num_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature. Two signatures match in each slot with probability equal to the sets' similarity.

    Each element has its own Poisson process, seeded by the element and with its weight as the rate. Each arrival is
    assigned to a random slot, and each slot keeps the earliest element. An element is dropped once its arrival time
    passes the largest per-slot minimum, so a large set costs about one draw per element rather than `num_slots`.
    """
    elements, weights = weighted_set
    signature = np.zeros(num_slots, np.uint64)
    min_times = np.full(num_slots, np.inf)
    last_times = np.zeros(len(elements))
    draw_offset = 0
    draws_per_round = math.ceil(
        num_slots * math.log(num_slots + 1) / max(len(elements), 1)
    )
    while len(elements):
        random_bits = mix64(
            elements
            + np.arange(draw_offset, draw_offset + draws_per_round, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
        )
        times = (
            last_times
            - np.cumsum(np.log(((random_bits >> 24) + 0.5) / 2**40), axis=0) / weights
        )
        slots = (random_bits & 0xFFFFFF).view(np.int64) * num_slots >> 24
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_earliest = times == min_times[slots]
        signature[slots[is_earliest]] = elements[np.nonzero(is_earliest)[1]]
        is_active = times[-1] < min_times.max()
        elements = elements[is_active]
        weights = weights[is_active]
        last_times = times[-1, is_active]
        draw_offset = draw_offset + draws_per_round
    return signature


def probability_jaccard(first: WeightedSet, second: WeightedSet) -> float:
    """Compute the similarity as the sum over shared elements i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    With equal weights this is the standard Jaccard similarity. After sorting by x / y, the maximum is the y term before
    element i and the x term from i onwards, so every inner sum can be computed from cumulative sums.
    """
    _, first_indices, second_indices = np.intersect1d(
        first[0], second[0], assume_unique=True, return_indices=True
    )
    x = first[1][first_indices]
    y = second[1][second_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_terms = first[1].sum() - (np.cumsum(x) - x)
    y_terms = second[1].sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_terms / x + y_terms / y)))
