"""Volumes between two model surfaces over a rectangle, with a proven error.

The difference of two Gaussian networks is one again, ``d(p) = b + sum_j w_j *
exp(-|p - c_j|^2 / s_j^2)``, whose integral over a rectangle is known exactly.
Where ``d`` keeps its sign, that is the volume of ``|d|`` too.  On a grid of
rectangles, bounds of ``d`` tell where this is so; the others leave an error that
shrinks with the square of the grid's step.  The grid is refined until it is
small enough.
"""

from __future__ import annotations

import math

import numpy as np

#: Lines a side of the first and of the finest grid, and cells looked at together.
_FIRST, _FINEST, _CELLS = 16, 4096, 1 << 20
_erf = np.frompyfunc(math.erf, 1, 1)


class _Axis:
    """What each unit contributes along one axis, for every interval between the lines ``at``."""

    def __init__(self, at: np.ndarray, centre: np.ndarray, width: np.ndarray):
        offset = (at[:, None] - centre) / width
        ends = np.exp(-offset * offset)
        inside = (offset[:-1] < 0) & (offset[1:] > 0)
        middle = (offset[:-1] + offset[1:]) / 2
        self.integral = np.diff(_erf(offset).astype(np.float64), axis=0) * width * (math.sqrt(math.pi) / 2)
        self.least = np.minimum(ends[:-1], ends[1:])
        self.most = np.where(inside, 1.0, np.maximum(ends[:-1], ends[1:]))
        self.value = np.exp(-middle * middle)
        # bounds of the derivative, whose own extremes lie at +-1 / sqrt(2)
        slope = -2 * offset * ends / width
        peak = math.sqrt(2 / math.e) / width
        self.slope_least = np.minimum(slope[:-1], slope[1:])
        self.slope_most = np.maximum(slope[:-1], slope[1:])
        for sign, kept, end in ((1, self.slope_least, -peak), (-1, self.slope_most, peak)):
            turn = sign / math.sqrt(2)
            met = (offset[:-1] < turn) & (offset[1:] > turn)
            kept[met] = np.broadcast_to(end, met.shape)[met]


def _steepest(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The largest absolute value of ``sum_j w_j * slope_j * value_j`` for each pair of intervals."""
    # products of a slope of any sign with a positive value, split so that each part is a plain matrix product
    up, down = np.maximum(high, 0), np.minimum(high, 0)
    top = (np.maximum(w, 0) * up) @ other_high.T + (np.maximum(w, 0) * down) @ other_low.T
    bottom = (np.maximum(w, 0) * np.minimum(low, 0)) @ other_high.T + (np.maximum(w, 0) * np.maximum(low, 0)) @ other_low.T
    negative = np.minimum(w, 0)
    top += (negative * np.minimum(low, 0)) @ other_high.T + (negative * np.maximum(low, 0)) @ other_low.T
    bottom += (negative * up) @ other_high.T + (negative * down) @ other_low.T
    return np.maximum(np.abs(top), np.abs(bottom))


def volumes(box: tuple[float, float, float, float], centres: np.ndarray, widths: np.ndarray, weights: np.ndarray,
            constant: float, tolerance: float = 5e-4) -> tuple[float, float]:
    """Volumes above and below zero of ``d`` over ``box`` (``x_min, x_max, y_min, y_max``).

    Each is off by at most ``tolerance`` times their sum.  Surfaces that nearly
    coincide almost everywhere can stay open on the finest grid; its cells then
    count by their exact integrals, as if none held both signs.
    """
    units, which = np.unique(np.column_stack([centres, widths]), axis=0, return_inverse=True)
    w = np.zeros(len(units))
    np.add.at(w, which.ravel(), weights)  # equal units of both models cancel exactly
    units, w = units[w != 0], w[w != 0]
    area = (box[1] - box[0]) * (box[3] - box[2])
    if not len(w):
        return max(constant, 0.0) * area, max(-constant, 0.0) * area
    lines = _FIRST
    while True:
        x = _Axis(np.linspace(box[0], box[1], lines + 1), units[:, 0], units[:, 2])
        y = _Axis(np.linspace(box[2], box[3], lines + 1), units[:, 1], units[:, 2])
        cell, half = area / lines**2, ((box[1] - box[0]) / lines / 2, (box[3] - box[2]) / lines / 2)
        net = parted = error = 0.0
        strip = max(1, _CELLS // lines)
        for at in range(0, lines, strip):
            own = slice(at, at + strip)
            exact = (x.integral[own] * w) @ y.integral.T + constant * cell
            middle = (x.value[own] * w) @ y.value.T + constant
            reach = (half[0] * _steepest(x.slope_least[own], x.slope_most[own], y.least, y.most, w)
                     + half[1] * _steepest(y.slope_least, y.slope_most, x.least[own], x.most[own], w).T)
            # the smaller part of a cell whose sign is open is no larger than this
            smaller = np.maximum(np.minimum(reach + middle, reach - middle), 0) * cell
            net += exact.sum()
            parted += np.abs(exact).sum()
            error += smaller.sum()
        if error <= 2 * tolerance * parted or lines == _FINEST:
            total = parted + (error if lines < _FINEST else 0.0)
            return max(total + net, 0.0) / 2, max(total - net, 0.0) / 2
        lines *= 2
