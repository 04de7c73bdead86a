"""Weighted allocation: exact fractional shares with caps, and integer apportionment."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a cap by weight.

    If the caps of all entries with nonzero weight sum to less than `total`, each gets its cap.
    """
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(caps[i], total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def allocate_sainte_lague(
    votes: np.ndarray, seats: int, max_seats: np.ndarray
) -> np.ndarray:
    """Apportion seats by the highest Sainte-Laguë quotient, votes / (2 * seats won + 1).

    Ties go to the lower index. Each party is capped at its `max_seats`, which must sum to at
    least `seats` and be 0 for parties with no votes. Bisection finds the cutoff quotient instead
    of assigning seats one at a time, so the cost does not depend on the number of seats.
    """

    def allocate(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), max_seats).astype(
            np.int64
        )

    if seats == 0:
        return allocate(0)
    low, high = 0.0, seats / votes.sum()
    while allocate(high).sum() < seats:
        high *= 2
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if allocate(mid).sum() < seats else (low, mid)
    # Floating-point rounding can hide a tie, so assign the seats nearest the cutoff by quotient.
    allocation = allocate(low * (1 - 1e-14))
    quotients = np.where(allocation < max_seats, votes / (2 * allocation + 1), -1)
    allocation[np.argsort(-quotients, kind="stable")[: seats - allocation.sum()]] += 1
    return allocation
