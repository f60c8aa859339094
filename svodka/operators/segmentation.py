"""Cutting a series into stretches of steady level."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Ship this module's code with the tasks, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_segments(values: Sequence[int], least: int, penalty: float = 2.0) -> list[int]:
    """Where the segments of `values` start that have the least cost, each of at least `least` values.

    The cost is the sum of squared differences from each segment's mean, plus `penalty` * ln(n) times the mean squared
    difference of all values from their mean for every cut. Of equal costs the fewest segments win, then the earliest cuts.
    A series shorter than twice `least` stays whole. The values are whole numbers, so that sums are exact."""
    n = len(values)
    sums, squares = (np.array([0, *np.cumsum(np.array(row, object))], object) for row in (values, [v * v for v in values]))

    def spread(starts: np.ndarray, end: int) -> np.ndarray:
        sizes = (end - starts).astype(object)
        return ((sizes * (squares[end] - squares[starts]) - (sums[end] - sums[starts]) ** 2) / sizes).astype(float)

    if n < 2 * least:
        return [0] if n else []
    cut_cost = penalty * math.log(n) * spread(np.array([0]), n)[0] / n
    costs, cuts = np.full(n + 1, np.inf), {0: ()}
    costs[0] = -cut_cost
    for end in range(least, n + 1):
        starts = np.array([0, *range(least, end - least + 1)])
        found = costs[starts] + cut_cost + spread(starts, end)
        costs[end] = found.min()
        cuts[end] = min(((*cuts[start], int(start)) for start in starts[found == costs[end]]), key=lambda c: (len(c), c))
    return list(cuts[n])
