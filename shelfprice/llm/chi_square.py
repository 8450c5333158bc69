"""The chi-square law for even numbers of degrees of freedom, in closed form."""

from __future__ import annotations

import math


def share_within(x: float, degrees: int) -> float:
    """Probability of a value of at most ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def quantile(share: float, degrees: int) -> float:
    """The value that ``share`` of the law does not exceed."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if share_within(middle, degrees) < share else (low, middle)
    return high
