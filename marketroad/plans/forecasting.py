"""Forecasting jobs over the jam export in ``root``.

Series are the hourly training profiles of every street and weekday (see
:mod:`marketroad.plans.traffic`), split 90/10 in hour order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketroad.operators import forecasting as fc
from marketroad.operators import splits, traffic
from marketroad.operators.long_series import compare_raw_series
from marketroad.plans.traffic import prepare
from marketroad.session import run_dir, ship_package
from marketroad.sources import read_table, write_new_table


def _split_of(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validation split, 90/10 train/test split of its training profiles)."""
    split = splits.validation_split(features)
    return split, splits.train_test_split(splits.training_profiles(split))


def profile_split(spark: SparkSession, root: str) -> DataFrame:
    """90/10 split of the training profile of every street-and-weekday series."""
    ship_package(spark)
    return _split_of(traffic.calendar_features(read_table(spark, root, "jams")))[1]


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return fc.compare_models(profile_split(spark, root))


def raw_series_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The models of :func:`model_comparison` fitted to each series' raw train rows instead of its hourly profile."""
    ship_package(spark)
    return compare_raw_series(splits.validation_split(traffic.calendar_features(read_table(spark, root, "jams"))))


def model_comparison_by_street(spark: SparkSession, root: str) -> DataFrame:
    """The model ranking of :func:`model_comparison` within each street."""
    return fc.compare_models_by_street(profile_split(spark, root))


def forecast_interval_coverage(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """How often the held-out profile points fall inside each compared model's
    prediction interval."""
    return fc.interval_coverage(profile_split(spark, root), alpha=alpha)


def forecast_arma(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    return fc.forecast_profiles(profile_split(spark, root), [("ARMA", (1, 0, 1), False)], alpha)


def forecast_arima(
    spark: SparkSession, root: str, order: tuple[int, int, int] = (2, 2, 2), params: DataFrame | None = None, alpha: float = 0.1
) -> DataFrame:
    """ARIMA forecasts of every series with a fixed order, or with the order of
    its street from ``params`` (``street, p, d, q``)."""
    specs = fc.tuned_specs(params) if params is not None else [("ARIMA", order, fc.arima_mean(order[1]))]
    return fc.forecast_profiles(profile_split(spark, root), specs, alpha)


def forecast_sarima(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    return fc.forecast_profiles(profile_split(spark, root), [("SARIMA", (1, 1, 1), False)], alpha)


def forecast_intervals(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """ARIMA(2,2,2) forecasts aligned to the held-out actuals by step, with
    ``1 - alpha`` prediction bounds."""
    aligned = forecast_arima(spark, root, alpha=alpha)
    return aligned.select("street", "weekday", "step", "hour", "actual", "prediction", "lower", "upper")


def forecast_mape(spark: SparkSession, root: str) -> DataFrame:
    split = splits.validation_split(traffic.calendar_features(read_table(spark, root, "jams")))
    return fc.stand_in_mape(split, splits.training_profiles(split))


def persistence_baseline_mape(spark: SparkSession, root: str) -> DataFrame:
    split = splits.validation_split(traffic.calendar_features(read_table(spark, root, "jams")))
    return fc.persistence_mape(splits.train_test_split(splits.training_profiles(split)))


def backtest_order(spark: SparkSession, root: str, order: tuple[int, int, int] = (1, 0, 3)) -> DataFrame:
    return fc.backtest_order(profile_split(spark, root), order)


def arima_order_tuning(spark: SparkSession, root: str, out_dir: str | None = None, **grid) -> DataFrame:
    """The winning order per street, with its mean MAPE and fitted count.

    All candidates and the winners are written as new tables, ``candidates``
    and ``orders``, below ``out_dir``; later jobs take the path of the latter.
    """
    return _search(profile_split(spark, root), out_dir, **grid)


def _search(split: DataFrame, out_dir: str | None = None, **grid) -> DataFrame:
    spark = split.sparkSession
    out_dir = out_dir or run_dir(spark, "order-tuning")
    candidates, orders = os.path.join(out_dir, "candidates"), os.path.join(out_dir, "orders")
    write_new_table(fc.tune_orders(split, **grid), candidates)
    write_new_table(fc.best_orders(spark.read.parquet(candidates)), orders)
    return spark.read.parquet(orders)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of this run, for steps that read them more than once."""
    path = run_dir(rows.sparkSession, name)
    write_new_table(rows, path)
    return rows.sparkSession.read.parquet(path)


def _orders(split: DataFrame, params_path: str | None) -> DataFrame:
    """The orders saved at ``params_path``, else those of a new search over ``split``."""
    found = split.sparkSession.read.parquet(params_path) if params_path else _search(split)
    return found.select("street", "p", "d", "q")


def forecast_with_tuned_orders(spark: SparkSession, root: str, params_path: str | None = None) -> DataFrame:
    """Forecasts of every series with its street's saved order (the search runs
    first unless ``params_path`` names a saved table)."""
    split = _stored(profile_split(spark, root), "profiles")
    return fc.forecast_profiles(split, fc.tuned_specs(_orders(split, params_path)))


def forecast_validation(spark: SparkSession, root: str, params_path: str | None = None) -> DataFrame:
    """Refit each street's order on its profiles, forecast as many steps as
    each series has validation rows, and score MAPE by position."""
    ship_package(spark)
    split, profiles = _split_of(traffic.calendar_features(read_table(spark, root, "jams")))
    profiles = _stored(profiles, "profiles")
    validation = split.where(F.col("part") == "validation").select(*fc.SERIES, "pos", fc.METRIC)
    return fc.validate_forecast(profiles, _stored(validation, "validation"), _orders(profiles, params_path))


def chosen_series_forecast(
    spark: SparkSession, root: str, series: list[tuple[str, int]] | None = None, alpha: float = 0.1
) -> DataFrame:
    """ARIMA(2,2,2) forecasts of the held-out hours of chosen (street, weekday) series, beside the actual delays.

    Without a list, two weekdays of each of the three streets with most jam rows are taken.
    """
    if series is None:
        jams = read_table(spark, root, "jams").where(F.col("street").isNotNull())
        busy = jams.groupBy("street").count().orderBy(F.desc("count"), "street").limit(3).collect()
        series = [(row.street, day) for row, days in zip(busy, ((2, 3), (1, 3), (4, 6))) for day in days]
    chosen = spark.createDataFrame(sorted(set(series)), "street string, weekday int")
    split = profile_split(spark, root).join(F.broadcast(chosen), ["street", "weekday"], "left_semi")
    found = fc.forecast_profiles(split, [("ARIMA", (2, 2, 2), False)], alpha)
    return found.select("street", "weekday", "pos", "hour", "actual", "prediction", "lower", "upper")


def traffic_forecast_study(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """From the exports to validated forecasts of the ``k`` busiest streets, each stage on the stored tables of the last.

    Prepares and stores profiles, train and validation rows, finds and stores
    each street's order, and scores every series on its validation rows.
    ``status`` is ``ok`` or says why there is no score.
    """
    out_dir = out_dir or run_dir(spark, "traffic-study")
    paths = prepare(spark, root, os.path.join(out_dir, "prepared"), k)
    profiles, validation = spark.read.parquet(paths["profiles"]), spark.read.parquet(paths["validation"])
    split = splits.train_test_split(profiles)
    orders = os.path.join(out_dir, "orders")
    write_new_table(fc.best_orders(fc.tune_orders(split)), orders)
    params = spark.read.parquet(orders).select("street", "p", "d", "q")
    scores = fc.validate_forecast(split, validation, params).select("street", "weekday", "mape", F.col("status").alias("fit"))
    hours = profiles.groupBy("street", "weekday").agg(F.count(F.lit(1)).alias("profile_hours"))
    status = (
        F.when(F.col("mape").isNotNull(), "ok").when(F.col("p").isNull(), "no_order")
        .when(F.col("fit") == "too_short", F.col("fit")).otherwise("no_actual_values")
    )
    return (
        validation.groupBy("street", "weekday").agg(F.count(F.lit(1)).alias("validation_rows"))
        .join(hours, ["street", "weekday"], "left").join(params, "street", "left").join(scores, ["street", "weekday"], "left")
        .select(
            "street", "weekday", F.coalesce("profile_hours", F.lit(0)).alias("profile_hours"), "validation_rows",
            "p", "d", "q", "mape", status.alias("status"),
        )
    )
