"""Grouped forecasting jobs over every street-and-weekday series.

The series are hourly profiles (at most 24 points), so each is packed into one
row. Python gets batches of whole series and fits all of one batch that share
a model order at once with :mod:`marketroad.operators.arima`. Model orders
arrive as columns, so one job can fit several models or an order per street.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketroad.functions.joins import salted_join
from marketroad.functions.metrics import EPSILON, ape
from marketroad.operators import arima
from marketroad.session import shared_dir

SERIES = ("street", "weekday")
METRIC = "median_delay"

# The three models compared on the profiles: label, (p, d, q), whether a mean is estimated.
COMPARED_MODELS = (
    ("ARMA", (1, 0, 1), False),
    ("ARIMA", (2, 2, 2), False),
    ("SARIMA", (1, 1, 1), False),
)
# Order grid of the tuning search and its early-stop threshold on mean MAPE.
GRID_P = tuple(range(4))
GRID_D = tuple(range(2))
GRID_Q = tuple(range(10))
STOP_BELOW = 0.2
# Weekdays used when scoring one order per street (Monday = 0 ... Saturday = 5).
BACKTEST_WEEKDAYS = tuple(range(6))

ORDER = ("p", "d", "q")
SPEC_COLUMNS = ("model", *ORDER, "include_mean")

# Fewest and most rows (series or streets) that one task fits. Fitting many at once
# costs little more than fitting a few, so small tasks are only made to use all cores.
FEWEST_ROWS, MOST_ROWS = 64, 1024
# Values of series that are fitted at once.
VALUES_AT_ONCE = 1 << 19
# Steps of a long horizon that are forecast at once.
STEPS_PER_BLOCK = 10_000


def arima_mean(d: int) -> bool:
    """ARIMA models estimate a mean only without differencing."""
    return d == 0


def spread(rows: DataFrame, fewest: int = FEWEST_ROWS, most: int = MOST_ROWS, by: Sequence[str] = ()) -> DataFrame:
    """``rows``, computed once, in partitions of ``fewest`` to ``most`` rows: enough for all cores, no more than needed.

    Rows that are alike in ``by`` come together, in as few partitions as that allows.
    """
    shared_dir(rows.sparkSession)
    kept = rows.checkpoint(eager=True)
    count, cores = kept.count(), rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(count / most), min(math.ceil(count / fewest), 2 * cores))
    return kept.repartitionByRange(parts, *by, F.xxhash64("street")) if by else kept.repartition(parts)


def _with_specs(df: DataFrame, specs: Sequence[tuple[str, tuple[int, int, int], bool]]) -> DataFrame:
    """Attach each model spec to every row (a literal array of a few specs, exploded)."""
    array = F.array(
        *(
            F.struct(
                F.lit(label).alias("model"),
                F.lit(p).alias("p"),
                F.lit(d).alias("d"),
                F.lit(q).alias("q"),
                F.lit(bool(mean)).alias("include_mean"),
            )
            for label, (p, d, q), mean in specs
        )
    )
    return df.withColumn("_spec", F.explode(array)).select("*", *(F.col(f"_spec.{c}").alias(c) for c in SPEC_COLUMNS)).drop("_spec")


def series_parts(split: DataFrame, keys: Sequence[str] = SERIES, metric: str = METRIC) -> tuple[DataFrame, DataFrame]:
    """Train points, and test points numbered ``step = 1 ..`` after the train part."""
    train = split.where(F.col("part") == "train").select(*keys, "pos", F.col(metric).alias("value"))
    w = Window.partitionBy(*keys).orderBy("pos")
    test = split.where(F.col("part") == "test").select(
        *keys, "pos", "hour", F.col(metric).alias("actual"), F.row_number().over(w).cast("long").alias("step")
    )
    return train, test


def _packed(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series with its values in order; missing ones keep their place as NULL."""
    points = F.sort_array(F.collect_list(F.struct("pos", "value")))
    return train.groupBy(*keys).agg(F.transform(points, lambda x: x["value"]).alias("_values"))


def _specified(
    train: DataFrame, horizons: DataFrame, specs: DataFrame | Sequence[tuple[str, tuple[int, int, int], bool]], keys: Sequence[str]
) -> DataFrame:
    tasks = horizons.join(_packed(train, keys), list(keys), "left")
    if isinstance(specs, DataFrame):
        return tasks.join(specs, [c for c in specs.columns if c not in SPEC_COLUMNS])
    return _with_specs(tasks, specs)


def _fitted(pdf: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, arima.Fits]]:
    """Rows of a batch that share an order and are about as long, with their fits."""
    sizes = pdf["_values"].map(lambda v: 0 if v is None else len(v))
    pdf = pdf.assign(_size=sizes).sort_values("_size", kind="stable")
    for (p, d, q, mean), alike in pdf.groupby(["p", "d", "q", "include_mean"]):
        for _, rows in alike.groupby(alike["_size"].clip(lower=1).cumsum() // VALUES_AT_ONCE):
            values = [np.array([] if v is None else v, float) for v in rows["_values"]]
            yield rows, arima.fit(values, (int(p), int(d), int(q)), bool(mean))


def ddl(df: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def fit_forecast(
    train: DataFrame,
    horizons: DataFrame,
    specs: DataFrame | Sequence[tuple[str, tuple[int, int, int], bool]],
    keys: Sequence[str] = SERIES,
    alpha: float = 0.1,
) -> DataFrame:
    """Fit every (series, model) pair and forecast ``horizon`` steps, a few dozen at most.

    ``train`` holds ``keys, pos, value``; ``horizons`` one row per series
    with ``keys, horizon``; ``specs`` is either a few literal model specs
    applied to every series, or a DataFrame of specs keyed by a subset of
    ``keys`` (for instance tuned orders per street). Returns ``keys, model,
    p, d, q, step, prediction, lower, upper, status`` with a row for every
    step. A series that is too short to fit keeps its rows without forecasts,
    and a fit that did not converge says so.
    """
    tasks = _specified(train, horizons, specs, keys)
    kept = [*keys, "model", "p", "d", "q"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, fits in _fitted(batch):
                ahead, wide = arima.forecast(fits, int(rows["horizon"].max()), alpha)
                none = fits.status == "too_short"
                ahead[none], wide[none] = np.nan, np.nan
                steps = rows["horizon"].astype(int)
                out = rows[kept].copy()
                out["_ahead"] = [a[:n] for a, n in zip(ahead, steps)]
                out["_wide"] = [w[:n] for w, n in zip(wide, steps)]
                out["status"] = fits.status
                yield out

    schema = f"{ddl(tasks, kept)}, _ahead array<double>, _wide array<double>, status string"
    fitted = spread(tasks, by=ORDER).mapInPandas(run, schema)
    value, half = F.nanvl("_point._ahead", F.lit(None)), F.nanvl("_point._wide", F.lit(None))
    return fitted.select(*kept, "status", F.posexplode(F.arrays_zip("_ahead", "_wide")).alias("_step", "_point")).select(
        *kept, (F.col("_step") + 1).cast("long").alias("step"), value.alias("prediction"),
        (value - half).alias("lower"), (value + half).alias("upper"), "status",
    )


def test_horizons(test: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return test.groupBy(*keys).agg(F.count(F.lit(1)).alias("horizon"))


def aligned_forecasts(forecasts: DataFrame, test: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Forecasts matched to held-out actuals by step."""
    return forecasts.join(test, [*keys, "step"]).select(
        *keys, "model", "p", "d", "q", "step", "pos", "hour", "actual", "prediction", "lower", "upper", "status"
    )


def series_mape(aligned: DataFrame, keys: Sequence[str] = SERIES, by: Sequence[str] = ("model", "p", "d", "q")) -> DataFrame:
    """Per series (and model), scored points ``n`` and mean absolute percentage
    error ``mape`` over points with a finite actual and a prediction."""
    scored = aligned.where(
        F.col("actual").isNotNull() & ~F.isnan("actual") & F.col("prediction").isNotNull()
    )
    return scored.groupBy(*keys, *by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(ape(F.col("actual"), F.col("prediction"))).alias("mape")
    )


def forecast_profiles(
    split: DataFrame,
    specs: DataFrame | Sequence[tuple[str, tuple[int, int, int], bool]],
    alpha: float = 0.1,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Fit the train part of each profile and forecast its test part:
    ``keys, model, p, d, q, step, pos, hour, actual, prediction, lower, upper, status``."""
    train, test = series_parts(split, keys)
    return aligned_forecasts(fit_forecast(train, test_horizons(test, keys), specs, keys, alpha), test, keys)


def per_series_scores(
    split: DataFrame, models: Sequence[tuple[str, tuple[int, int, int], bool]] = COMPARED_MODELS, alpha: float = 0.1
) -> DataFrame:
    """Per series and model: whether the fit succeeded and the MAPE of its
    forecast of the held-out tail. The grouped fit runs once; status and
    scores come from a single pass over its output."""
    train, test = series_parts(split)
    forecasts = fit_forecast(train, test_horizons(test), models, alpha=alpha)
    valid = F.col("actual").isNotNull() & ~F.isnan("actual") & F.col("prediction").isNotNull()
    return (
        forecasts.join(test, [*SERIES, "step"], "left")
        .groupBy(*SERIES, "model", "p", "d", "q")
        .agg(
            F.max(F.col("status") == "ok").alias("fitted"),
            F.avg(F.when(valid, ape(F.col("actual"), F.col("prediction")))).alias("mape"),
        )
    )


def _summarise(per_series: DataFrame, by: Sequence[str]) -> DataFrame:
    return per_series.groupBy(*by, "model", "p", "d", "q").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if("fitted").alias("fitted"),
        F.count("mape").alias("scored"),
        F.avg("mape").alias("mean_mape"),
    )


def compare_models(
    split: DataFrame, models: Sequence[tuple[str, tuple[int, int, int], bool]] = COMPARED_MODELS, alpha: float = 0.1
) -> DataFrame:
    """Mean MAPE over series of each model; ``rank`` 1 is the lowest."""
    summary = _summarise(per_series_scores(split, models, alpha), [])
    return summary.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_mape").asc_nulls_last(), "model")).cast("int")
    ).select("model", "p", "d", "q", "series", "fitted", "scored", "mean_mape", "rank")


def compare_models_by_street(
    split: DataFrame, models: Sequence[tuple[str, tuple[int, int, int], bool]] = COMPARED_MODELS, alpha: float = 0.1
) -> DataFrame:
    """Per street, each model's mean MAPE over the street's weekday series and
    its rank among the models (1 = lowest; the window holds one row per model)."""
    summary = _summarise(per_series_scores(split, models, alpha), ["street"])
    w = Window.partitionBy("street").orderBy(F.col("mean_mape").asc_nulls_last(), "model")
    return summary.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "street", "model", "p", "d", "q", "series", "fitted", "scored", "mean_mape", "rank"
    )


def interval_coverage(
    split: DataFrame, models: Sequence[tuple[str, tuple[int, int, int], bool]] = COMPARED_MODELS, alpha: float = 0.1
) -> DataFrame:
    """Per model: held-out points with a finite actual and a forecast, the share
    of them inside the ``1 - alpha`` prediction interval, and the mean
    interval width."""
    aligned = forecast_profiles(split, models, alpha)
    scored = aligned.where(F.col("actual").isNotNull() & ~F.isnan("actual") & F.col("prediction").isNotNull())
    inside = (F.col("actual") >= F.col("lower")) & (F.col("actual") <= F.col("upper"))
    return scored.groupBy("model", "p", "d", "q").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"),
    )


def backtest_order(
    split: DataFrame, order: tuple[int, int, int] = (1, 0, 3), weekdays: Sequence[int] = BACKTEST_WEEKDAYS
) -> DataFrame:
    """Mean MAPE per street of one ARIMA order over the given weekdays; failed
    fits are skipped. ``n_fitted`` counts the series that scored."""
    chosen = split.where(F.col("weekday").isin(list(weekdays)))
    spec = [("ARIMA", order, arima_mean(order[1]))]
    per_series = series_mape(forecast_profiles(chosen, spec))
    return per_series.groupBy("street", "p", "d", "q").agg(
        F.count(F.lit(1)).alias("n_fitted"), F.avg("mape").alias("mape")
    )


def _mape(actual: np.ndarray, pred: np.ndarray) -> float | None:
    keep = np.isfinite(actual)
    if not keep.any():
        return None
    a = actual[keep]
    return float(np.mean(np.abs(a - pred[keep]) / np.maximum(np.abs(a), EPSILON)))


def tune_orders(
    split: DataFrame,
    p_values: Sequence[int] = GRID_P,
    d_values: Sequence[int] = GRID_D,
    q_values: Sequence[int] = GRID_Q,
    stop_below: float | None = STOP_BELOW,
    weekdays: Sequence[int] = BACKTEST_WEEKDAYS,
) -> DataFrame:
    """Grid search of ARIMA orders for every street.

    For each ``(p, d)`` a street walks ``q`` upward: its weekday profiles are
    fitted and scored by their mean MAPE, and the walk stops at the first score
    below ``stop_below``. The streets of a batch walk together, so each order is
    fitted to all of them at once. Returns every tried candidate: ``street, p, d, q,
    mape, n_fitted, stopped`` (``mape`` is NULL when no weekday could be fitted).
    """
    values = F.transform(F.sort_array(F.collect_list(F.struct("pos", METRIC))), lambda x: x[METRIC])
    parts = split.where(F.col("weekday").isin(list(weekdays))).groupBy("street", "weekday", "part").agg(values.alias("v"))
    series = parts.groupBy("street", "weekday").agg(
        F.max(F.when(F.col("part") == "train", F.col("v"))).alias("train"),
        F.max(F.when(F.col("part") == "test", F.col("v"))).alias("test"),
    )
    # At most one short series for each weekday.
    streets = series.groupBy("street").agg(F.sort_array(F.collect_list(F.struct("weekday", "train", "test"))).alias("_series"))
    pairs = F.array(*(F.struct(F.lit(p).alias("p"), F.lit(d).alias("d")) for p in p_values for d in d_values))
    tasks = streets.withColumn("_pd", F.explode(pairs)).select("street", "_series", "_pd.p", "_pd.d")

    def walk(p: int, d: int, rows: pd.DataFrame) -> list[tuple]:
        out, walking = [], set(rows["street"])
        series = [
            (street, *(np.array([] if s[part] is None else s[part], float) for part in ("train", "test")))
            for street, own in zip(rows["street"], rows["_series"]) for s in own
        ]
        for q in q_values:
            live = [s for s in series if s[0] in walking]
            if not live:
                break
            fits = arima.fit([train for _, train, _ in live], (p, d, q), arima_mean(d))
            ahead, _ = arima.forecast(fits, max(1, *(len(test) for _, _, test in live)))
            scores: dict[str, list[float]] = {street: [] for street, _, _ in live}
            for (street, _, test), status, guess in zip(live, fits.status, ahead):
                score = _mape(test, guess[: len(test)]) if status != "too_short" else None
                if score is not None:
                    scores[street].append(score)
            for street, own in scores.items():
                mape = float(np.mean(own)) if own else None
                stop = stop_below is not None and mape is not None and mape < stop_below
                out.append((street, p, d, q, mape, len(own), stop))
                if stop:
                    walking.discard(street)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (p, d), rows in batch.groupby(["p", "d"]):
                yield pd.DataFrame(walk(int(p), int(d), rows), columns=["street", "p", "d", "q", "mape", "n_fitted", "stopped"])

    schema = f"{ddl(tasks, ['street'])}, p int, d int, q int, mape double, n_fitted int, stopped boolean"
    return spread(tasks, by=["p", "d"]).mapInPandas(run, schema)


def best_orders(candidates: DataFrame) -> DataFrame:
    """Per street, the candidate with the lowest MAPE, ties to the lowest
    ``(p, d, q)``; candidates without a score cannot win."""
    w = Window.partitionBy("street").orderBy(F.col("mape").asc(), "p", "d", "q")
    return (
        candidates.where(F.col("mape").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("street", "p", "d", "q", "mape", "n_fitted")
    )


def tuned_specs(params: DataFrame) -> DataFrame:
    """Per-street model specs from a ``(street, p, d, q)`` table."""
    return params.select(
        "street",
        F.lit("ARIMA").alias("model"),
        F.col("p").cast("int").alias("p"),
        F.col("d").cast("int").alias("d"),
        F.col("q").cast("int").alias("q"),
        (F.col("d") == 0).alias("include_mean"),
    )


def validate_forecast(
    split: DataFrame, validation: DataFrame, params: DataFrame, alpha: float = 0.1
) -> DataFrame:
    """Refit each street's order on the train part of its profiles, forecast as
    many steps as the series has validation rows, and score by position.

    ``validation`` holds the raw validation rows (``street, weekday, pos,
    median_delay``). Returns per series ``street, weekday, p, d, q, horizon,
    n, mape, status``; a series that can't be fitted has a NULL ``mape``.
    """
    train, _ = series_parts(split)
    # Validation rows are numbered by position after the cut: an aggregate and a
    # join instead of a per-series window, since a raw series can be very long.
    firsts = validation.groupBy(*SERIES).agg(F.min("pos").alias("_first"), F.count(F.lit(1)).alias("horizon"))
    actual = salted_join(validation.select(*SERIES, "pos", METRIC), firsts, SERIES, "pos", "inner").select(
        *SERIES, (F.col("pos") - F.col("_first") + 1).alias("step"), F.col(METRIC).alias("actual")
    )
    horizons = firsts.select(*SERIES, "horizon")
    fitted = fitted_orders(_specified(train, horizons, tuned_specs(params), SERIES))
    shared_dir(split.sparkSession)
    fitted = fitted.checkpoint(eager=True)
    scored = long_forecasts(fitted).join(actual, [*SERIES, "step"]).where(F.col("actual").isNotNull() & ~F.isnan("actual"))
    scores = scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg(ape(F.col("actual"), F.col("prediction"))).alias("mape")
    )
    return fitted.join(scores, list(SERIES), "left").select(
        *SERIES, "p", "d", "q", "horizon", F.coalesce("n", F.lit(0)).alias("n"), "mape", "status"
    )


def fitted_orders(tasks: DataFrame) -> DataFrame:
    """Each series with its first forecasts and the recurrence that continues them."""
    kept = [*SERIES, "p", "d", "q", "horizon"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, fits in _fitted(batch):
                ahead, _ = arima.forecast(fits, sum(fits.order) + 1)
                yield rows[kept].assign(
                    head=list(ahead), weights=list(fits.weights()), constant=fits.constants(), status=fits.status
                )

    schema = f"{ddl(tasks, kept)}, head array<double>, weights array<double>, constant double, status string"
    return spread(tasks, by=ORDER).mapInPandas(run, schema)


def long_forecasts(fitted: DataFrame) -> DataFrame:
    """``street, weekday, p, d, q, step, prediction`` for the whole horizon of every fitted series, in blocks of steps."""
    kept = [*SERIES, "p", "d", "q"]
    starts = F.sequence(F.lit(0).cast("long"), F.col("horizon") - 1, F.lit(STEPS_PER_BLOCK).cast("long"))
    blocks = fitted.where((F.col("status") != "too_short") & (F.col("horizon") > 0)).withColumn("first", F.explode(starts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ahead = [
                arima.continued(
                    np.asarray(row.head), np.asarray(row.weights), row.constant, row.first, min(STEPS_PER_BLOCK, row.horizon - row.first)
                )
                for row in batch.itertuples()
            ]
            yield batch[[*kept, "first"]].assign(ahead=ahead)

    found = spread(blocks).mapInPandas(run, f"{ddl(fitted, kept)}, first long, ahead array<double>")
    return found.select(*kept, "first", F.posexplode("ahead").alias("_nth", "prediction")).select(
        *kept, (F.col("first") + F.col("_nth") + 1).alias("step"), "prediction"
    )


def stand_in_mape(split: DataFrame, profiles: DataFrame) -> DataFrame:
    """MAPE per series when each validation row is predicted by the training
    profile's mean at the same street, weekday and hour."""
    validation = split.where(F.col("part") == "validation").select(
        *SERIES, "hour", "pos", F.col(METRIC).alias("actual")
    )
    means = profiles.select(*SERIES, "hour", F.col(METRIC).alias("prediction"))
    predicted = salted_join(validation, means, [*SERIES, "hour"], "pos")
    scored = predicted.where(F.col("actual").isNotNull() & ~F.isnan("actual") & F.col("prediction").isNotNull())
    return scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg(ape(F.col("actual"), F.col("prediction"))).alias("mape")
    )


def persistence_mape(split: DataFrame) -> DataFrame:
    """MAPE per series of the order (0,1,0) forecast, which repeats the last
    train value; series without a train point or with a NULL last train
    value are absent."""
    last = (
        split.where(F.col("part") == "train")
        .groupBy(*SERIES)
        .agg(F.max_by(METRIC, "pos").alias("prediction"))
        .where(F.col("prediction").isNotNull())
    )
    test = split.where((F.col("part") == "test") & F.col(METRIC).isNotNull()).select(
        *SERIES, F.col(METRIC).alias("actual")
    )
    return (
        test.join(last, list(SERIES))
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(ape(F.col("actual"), F.col("prediction"))).alias("mape"))
    )


