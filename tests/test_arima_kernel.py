"""The least-squares ARIMA kernel: recovery, closed forms, gaps, intervals and long forecasts."""

from statistics import NormalDist

import numpy as np

from marketroad.operators import arima


def _moving(rng, n, ar, ma):
    e, x = rng.normal(size=n), np.zeros(n)
    for i in range(1, n):
        x[i] = ar * x[i - 1] + e[i] + ma * e[i - 1]
    return x


def test_recovers_arma_parameters_of_every_series_of_a_batch():
    rng = np.random.default_rng(11)
    fits = arima.fit([_moving(rng, 3000, 0.6, 0.3), _moving(rng, 2000, -0.4, 0.5)], (1, 0, 1))
    assert np.allclose(fits.ar.ravel(), [0.6, -0.4], atol=0.08) and np.allclose(fits.ma.ravel(), [0.3, 0.5], atol=0.08)
    assert np.allclose(fits.sigma2, 1, atol=0.1) and list(fits.status) == ["ok", "ok"]


def test_a_fit_does_not_depend_on_its_batch():
    rng = np.random.default_rng(2)
    series = [40 + np.cumsum(rng.normal(size=n)) for n in (21, 12, 17)]
    for order, mean in (((1, 0, 1), False), ((2, 2, 2), False), ((1, 0, 0), True)):
        together, _ = arima.forecast(arima.fit(series, order, mean), 3)
        for y, row in zip(series, together):
            assert np.allclose(arima.forecast(arima.fit([y], order, mean), 3)[0], row, rtol=1e-5)


def test_closed_forms_and_interval_growth():
    y = np.array([2.0, 4.0, 6.0, 8.0])
    ahead, wide = arima.forecast(arima.fit([y], (0, 1, 0)), 3)
    assert np.allclose(ahead, 8) and np.all(np.diff(wide) > 0)
    assert np.allclose(arima.forecast(arima.fit([y], (0, 0, 0), True), 2)[0], 5)
    assert np.allclose(arima.forecast(arima.fit([y], (0, 2, 0)), 2)[0], [10, 12])


def test_gaps_keep_their_place():
    y = np.array([np.nan, 2.0, 4.0, np.nan, 8.0, np.nan])
    assert np.allclose(arima.forecast(arima.fit([y, y[:5]], (0, 2, 0)), 2)[0], [[12, 14], [10, 12]])


def test_short_and_unsettled_fits_say_so(monkeypatch):
    assert list(arima.fit([np.array([5.0]), np.array([np.nan] * 4), np.array([])], (1, 1, 1)).status) == ["too_short"] * 3
    monkeypatch.setattr(arima, "MAX_STEPS", 1)
    assert arima.fit([_moving(np.random.default_rng(1), 50, 0.5, 0.5)], (1, 0, 1)).status[0] == "not_converged"


def test_integrated_forecast_variance_matches_the_psi_weight_formula():
    rng = np.random.default_rng(21)
    e = rng.normal(size=1201)
    fits = arima.fit([100 + np.cumsum(e[1:] + 0.5 * e[:-1])], (0, 1, 1))
    _, wide = arima.forecast(fits, 5, alpha=0.05)
    expected = [fits.sigma2[0] * (1 + h * (1 + fits.ma[0, 0]) ** 2) for h in range(5)]
    assert np.allclose((wide[0] / NormalDist().inv_cdf(0.975)) ** 2, expected)


def test_blocks_of_a_long_forecast_equal_the_whole():
    rng = np.random.default_rng(5)
    for order in ((2, 1, 2), (0, 2, 1), (3, 0, 2), (0, 0, 2)):
        fits = arima.fit([40 + np.cumsum(rng.normal(size=24))], order, order[1] == 0)
        whole = arima.forecast(fits, 60)[0][0]
        weights, constant = fits.recurrence(0)
        for first in (0, 2, 6, 41):
            assert np.allclose(arima.continued(whole[: sum(order) + 1], weights, constant, first, 10), whole[first : first + 10])
