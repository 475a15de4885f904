"""ARIMA fits of many short series at once, by conditional least squares.

Series are rows of right-aligned matrices. Gaps keep their place: inner ones
are bridged but not scored, and steps after the last known value count on from
the end of the series.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

MAX_STEPS = 80


@dataclass
class Fits:
    """Fitted parameters by series; ``status`` is ``ok``, ``too_short`` or ``not_converged``."""

    order: tuple[int, int, int]
    ar: np.ndarray
    ma: np.ndarray
    mean: np.ndarray
    sigma2: np.ndarray
    status: np.ndarray
    levels: list[np.ndarray]  # the last value of the series and of each of its differences
    centred: np.ndarray
    errors: np.ndarray
    late: np.ndarray  # missing points at the end of each series

    def weights(self) -> np.ndarray:
        """Each series' weights of its earlier values, latest first, in forecasts beyond the moving average."""
        poly = np.column_stack((np.ones(len(self.ar)), -self.ar))
        for _ in range(self.order[1]):
            poly = np.pad(poly, ((0, 0), (0, 1))) - np.pad(poly, ((0, 0), (1, 0)))
        return -poly[:, 1:]

    def constants(self) -> np.ndarray:
        """What these forecasts add to the weighted values."""
        return self.mean * (1 - self.ar.sum(1))

    def recurrence(self, i: int) -> tuple[np.ndarray, float]:
        """Weights and constant of series ``i``."""
        return self.weights()[i], self.constants()[i]


def _aligned(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    width = max(map(len, series))
    values, known = np.zeros((len(series), width)), np.zeros((len(series), width), bool)
    start, late = np.full(len(series), width), np.zeros(len(series), int)
    for i, y in enumerate(series):
        at = np.flatnonzero(np.isfinite(y))
        if len(at):
            inner = np.arange(at[0], at[-1] + 1)
            start[i], late[i] = width - len(inner), len(y) - 1 - at[-1]
            values[i, start[i] :] = np.interp(inner, at, y[at])
            known[i, start[i] :] = np.isfinite(y[inner])
    return values, known, start, late


def _errors(x: np.ndarray, scored: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    # Time comes first here, so that each step works on neighbouring numbers of all series.
    x, scored, ma = (np.ascontiguousarray(a.T) for a in (x, scored, ma))
    e = x.copy()
    for i in range(ar.shape[1]):
        e[i + 1 :] -= ar[:, i] * x[: len(x) - i - 1]
    e *= scored
    for t in range(1, len(x) if len(ma) else 0):
        back = min(t, len(ma))
        e[t] -= scored[t] * np.einsum("jn,jn->n", ma[:back], e[t - back : t][::-1])
    return e.T


def stable(coef: np.ndarray) -> np.ndarray:
    """Whether recurrences with these weights die out: all roots lie within 0.999.

    The weights are reduced to partial autocorrelations, which is far cheaper than
    finding the roots; all of them are below 1 exactly if the roots are.
    """
    rest = coef / 0.999 ** np.arange(1, coef.shape[1] + 1)
    fine = np.isfinite(rest).all(1)
    for _ in range(coef.shape[1]):
        last = rest[:, -1:]
        fine &= np.abs(last[:, 0]) < 1
        last = np.where(fine[:, None], last, 0.0)
        rest = (rest[:, :-1] + last * rest[:, -2::-1]) / (1 - last**2) if rest.shape[1] > 1 else rest[:, :0]
    return fine


def fit(series: list[np.ndarray], order: tuple[int, int, int], include_mean: bool = False) -> Fits:
    """Fit one order to every series by damped Gauss-Newton steps on the one-step errors."""
    p, d, q = order
    values, known, start, late = _aligned([np.append(np.full(d + 1, np.nan), y) for y in series])
    w, at = np.diff(values, d), np.arange(values.shape[1] - d)
    valid = at >= start[:, None]
    whole = np.logical_and.reduce([known[:, i : i + w.shape[1]] for i in range(d + 1)])
    scored = valid & whole & (at >= start[:, None] + p)
    n = scored.sum(1)
    size = p + q + include_mean
    theta = np.zeros((len(w), size))
    if include_mean:
        theta[:, -1] = (w * (valid & whole)).sum(1) / np.maximum(1, (valid & whole).sum(1))

    def errors(rows: np.ndarray, t: np.ndarray) -> np.ndarray:
        centre = t[:, -1:] if include_mean else 0.0
        return _errors(np.where(valid[rows], w[rows] - centre, 0.0), scored[rows], t[:, :p], t[:, p : p + q])

    status = np.where(n > size, "ok", "too_short").astype(object)
    damping = np.full(len(w), 1e-2)
    todo = np.flatnonzero(n > size) if size else np.array([], int)
    for _ in range(MAX_STEPS):
        if not len(todo):
            break
        now, scale = theta[todo], 1e-6 * (1 + np.abs(theta[todo]))
        moved = now[:, None] + scale[:, :, None] * np.eye(size)
        base = errors(todo, now)
        slope = errors(np.repeat(todo, size), moved.reshape(-1, size)).reshape(len(todo), size, -1)
        slope = (slope - base[:, None]) / scale[:, :, None]
        normal = slope @ slope.transpose(0, 2, 1)
        ridge = damping[todo, None] * (np.einsum("nii->ni", normal) + 1e-9)
        new = now - np.linalg.solve(normal + ridge[:, :, None] * np.eye(size), slope @ base[:, :, None])[:, :, 0]
        fine = stable(new[:, :p]) & stable(-new[:, p : p + q])
        old_loss = (base**2).sum(1)
        loss = np.where(fine, (errors(todo, np.where(fine[:, None], new, now)) ** 2).sum(1), np.inf)
        better = loss < old_loss
        theta[todo[better]] = new[better]
        damping[todo] *= np.where(better, 0.2, 6.0)
        settled = (better & (old_loss - loss <= 1e-7 * old_loss)) | (damping[todo] > 1e9) | (old_loss < 1e-18)
        todo = todo[~settled]
    status[todo] = "not_converged"
    every = np.arange(len(w))
    mean = theta[:, -1] if include_mean else np.zeros(len(w))
    e = errors(every, theta)
    levels = [np.diff(values, i)[:, -1] for i in range(d)]
    x = np.where(valid, w - mean[:, None], 0.0)
    return Fits(order, theta[:, :p], theta[:, p : p + q], mean, (e**2).sum(1) / np.maximum(1, n), status, levels, x, e, late)


def forecast(fits: Fits, steps: int, alpha: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of the ``steps`` points after each series, and half the width of their ``1 - alpha`` intervals."""
    p, d, q = fits.order
    total = steps + int(fits.late.max(initial=0))
    x, e = np.pad(fits.centred, ((0, 0), (p, 0))), np.pad(fits.errors, ((0, 0), (q, 0)))
    levels, out = [level.copy() for level in fits.levels], []
    for _ in range(total):
        value = (fits.ar * x[:, x.shape[1] - p :][:, ::-1]).sum(1) + (fits.ma * e[:, e.shape[1] - q :][:, ::-1]).sum(1)
        x, e = np.column_stack((x, value)), np.column_stack((e, np.zeros(len(e))))
        value = value + fits.mean
        for level in reversed(levels):
            level += value
            value = level.copy()
        out.append(value)
    weights = fits.weights()
    psi = np.zeros((len(x), total))
    for h in range(total):
        back = min(h, weights.shape[1])
        psi[:, h] = (h == 0) + (fits.ma[:, h - 1] if 0 < h <= q else 0) + (weights[:, :back] * psi[:, h - back : h][:, ::-1]).sum(1)
    wide = NormalDist().inv_cdf(1 - alpha / 2) * np.sqrt(fits.sigma2[:, None] * np.cumsum(psi**2, axis=1))
    take = fits.late[:, None] + np.arange(steps)
    return np.take_along_axis(np.column_stack(out), take, 1), np.take_along_axis(wide, take, 1)


def continued(head: np.ndarray, weights: np.ndarray, constant: float, first: int, count: int) -> np.ndarray:
    """Forecasts ``first`` to ``first + count - 1``, from 0, of a series whose forecasts begin with ``head``.

    Steps between ``head`` and ``first`` are jumped by a power of the recurrence.
    """
    size = len(weights)
    if first < len(head):
        rest = first + count - len(head)
        more = continued(head, weights, constant, len(head), rest) if rest > 0 else []
        return np.append(head[first : first + count], more)
    if not size:
        return np.full(count, constant)
    step = np.zeros((size + 1, size + 1))
    step[0, :size], step[0, size], step[size, size] = weights, constant, 1
    step[range(1, size), range(size - 1)] = 1
    state = np.linalg.matrix_power(step, first - len(head)) @ np.append(head[: -size - 1 : -1], 1)
    out = np.empty(count)
    for i in range(count):
        state = step @ state
        out[i] = state[0]
    return out
