"""Order search, winners and validation of the grouped forecasting jobs."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketroad.operators import arima
from marketroad.operators import forecasting as fc
from marketroad.operators import splits


def _profiles(spark, series):
    rows = [(street, wd, h, float(v)) for (street, wd), values in series.items() for h, v in enumerate(values)]
    return spark.createDataFrame(rows, "street string, weekday int, hour int, median_delay double")


def test_q_walk_stops_at_the_first_score_below_the_threshold(spark):
    flat = [100.0 + (h % 2) for h in range(20)]  # a near-constant made-up series: every order scores ~0.01
    split = splits.train_test_split(_profiles(spark, {("A", wd): flat for wd in range(6)}))
    rows = fc.tune_orders(split, p_values=(0,), d_values=(1,), q_values=(0, 1, 2)).collect()
    assert [(r["q"], r["stopped"]) for r in rows] == [(0, True)]
    assert rows[0]["n_fitted"] == 6


def test_full_walk_without_stop_rule(spark):
    flat = [100.0 + (h % 2) for h in range(20)]
    split = splits.train_test_split(_profiles(spark, {("A", 0): flat}))
    rows = fc.tune_orders(split, p_values=(0,), d_values=(1,), q_values=(0, 1, 2), stop_below=None).collect()
    assert sorted(r["q"] for r in rows) == [0, 1, 2]


def test_winner_is_lowest_mape_then_lowest_order(spark):
    candidates = spark.createDataFrame(
        [("A", 1, 0, 2, 0.3, 6), ("A", 0, 1, 5, 0.3, 6), ("A", 2, 1, 0, None, 0), ("B", 3, 1, 9, 0.5, 5)],
        "street string, p int, d int, q int, mape double, n_fitted int",
    )
    got = {r["street"]: (r["p"], r["d"], r["q"]) for r in fc.best_orders(candidates).collect()}
    assert got == {"A": (0, 1, 5), "B": (3, 1, 9)}


def test_validation_scores_raw_rows_by_position(spark):
    values = [10.0, 12.0, 11.0, 13.0, 12.0, 14.0, 13.0, 15.0, 14.0, 16.0]
    split = splits.train_test_split(_profiles(spark, {("A", 3): values}))
    validation = spark.createDataFrame(
        [("A", 3, 20 + i, v) for i, v in enumerate([15.0, 30.0, 7.5])], "street string, weekday int, pos long, median_delay double"
    )
    params = spark.createDataFrame([("A", 0, 1, 0)], "street string, p int, d int, q int")
    row = fc.validate_forecast(split, validation, params).first()
    last_train = values[8]  # 90% of 10 points: the first 9 are train
    expected = sum(abs(a - last_train) / a for a in (15.0, 30.0, 7.5)) / 3
    assert (row["horizon"], row["n"]) == (3, 3) and math.isclose(row["mape"], expected)


def test_by_street_ranking_agrees_with_per_series_scores(spark):
    series = {("A", wd): [100.0 + ((h * 3 + wd) % 7) * 5 for h in range(20)] for wd in range(3)}
    series.update({("B", wd): [50.0 + h * 2 + (h % 3) for h in range(20)] for wd in range(2)})
    split = splits.train_test_split(_profiles(spark, series))
    models = [("RW", (0, 1, 0), False), ("MEAN", (0, 0, 0), True)]
    per_series = fc.per_series_scores(split, models).collect()
    by_street = {(r["street"], r["model"]): r for r in fc.compare_models_by_street(split, models).collect()}
    for street in ("A", "B"):
        for model in ("RW", "MEAN"):
            scores = [r["mape"] for r in per_series if r["street"] == street and r["model"] == model]
            assert math.isclose(by_street[(street, model)]["mean_mape"], sum(scores) / len(scores))
        ranks = sorted(by_street[(street, m)]["rank"] for m in ("RW", "MEAN"))
        assert ranks == [1, 2]


def _walks(seed, lengths):
    """Made-up random-walk series around 40 of the given lengths."""
    rng = np.random.default_rng(seed)
    return [40.0 + np.cumsum(rng.normal(size=n)) for n in lengths]


def test_grouped_forecasts_equal_the_kernel_and_keep_every_series(spark):
    walks = [w.tolist() for w in _walks(11, (24, 24, 20, 10))]
    walks[1][3], walks[2][17] = None, None  # a gap inside, and the last training hour
    series = dict(zip([("A", 0), ("A", 1), ("B", 4), ("C", 2), ("D", 5)], [*walks, [7.0, 8.0]]))
    rows = [(s, wd, h, v) for (s, wd), values in series.items() for h, v in enumerate(values)]
    split = splits.train_test_split(spark.createDataFrame(rows, "street string, weekday int, hour int, median_delay double"))
    got = fc.forecast_profiles(split, [("ARIMA", (1, 1, 1), False)], alpha=0.1).collect()
    for key, values in series.items():
        cut = math.floor(0.9 * len(values))
        own = sorted((r for r in got if (r["street"], r["weekday"]) == key), key=lambda r: r["step"])
        assert [r["actual"] for r in own] == values[cut:] and [r["pos"] for r in own] == list(range(cut, len(values)))
        if key == ("D", 5):
            assert (own[0]["status"], own[0]["prediction"]) == ("too_short", None)
            continue
        ahead, wide = arima.forecast(arima.fit([np.array(values[:cut], float)], (1, 1, 1)), len(own), 0.1)
        np.testing.assert_allclose([r["prediction"] for r in own], ahead[0], rtol=1e-5)
        np.testing.assert_allclose([r["upper"] - r["lower"] for r in own], 2 * wide[0], rtol=1e-4)


def test_every_street_gets_an_order(spark):
    streets = {(f"S{i:02d}", wd): list(w) for i in range(23) for wd, w in enumerate(_walks(i, (20, 20)))}
    found = fc.best_orders(fc.tune_orders(splits.train_test_split(_profiles(spark, streets)), (0, 1), (1,), (0, 1)))
    assert {r["street"] for r in found.collect()} == {street for street, _ in streets}


def test_long_horizons_are_forecast_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(fc, "STEPS_PER_BLOCK", 7)
    split = splits.train_test_split(_profiles(spark, {("A", 3): list(_walks(4, (20,))[0])}))
    validation = spark.range(30).selectExpr("'A' as street", "3 as weekday", "id + 50 as pos", "cast(40 + id as double) as median_delay")
    row = fc.validate_forecast(split, validation, spark.createDataFrame([("A", 1, 1, 1)], "street string, p int, d int, q int")).first()
    train = np.array([r["median_delay"] for r in split.where("part = 'train'").orderBy("pos").collect()])
    ahead = arima.forecast(arima.fit([train], (1, 1, 1)), 30)[0][0]
    actual = 40.0 + np.arange(30)
    assert (row["horizon"], row["n"]) == (30, 30) and math.isclose(row["mape"], np.mean(np.abs(actual - ahead) / actual), rel_tol=1e-6)


def test_series_of_one_order_are_fitted_together_in_no_more_tasks_than_needed(spark):
    rows = spark.range(2000).selectExpr("cast(id AS string) AS street", "cast(id % 4 AS int) AS p")
    spread = fc.spread(rows, by=["p"])
    kinds = [row.kinds for row in spread.groupBy(F.spark_partition_id()).agg(F.count_distinct("p").alias("kinds")).collect()]
    assert len(kinds) <= 2 * spark.sparkContext.defaultParallelism and sum(kinds) <= len(kinds) + 3


def test_fits_of_long_series_take_few_at_once(monkeypatch):
    monkeypatch.setattr(fc, "VALUES_AT_ONCE", 40)
    series = pd.DataFrame({"_values": [[1.0, 2.0] * 15, None, [3.0] * 5, [2.0, 5.0] * 15], "p": 0, "d": 1, "q": 0, "include_mean": False})
    found = [(list(rows.index), len(fits.status)) for rows, fits in fc._fitted(series)]
    assert found == [([1, 2, 0], 3), ([3], 1)]
