"""ARIMA fits of series of any length, by the same least squares as :mod:`marketroad.operators.arima`.

A series is cut into blocks. Within a block the errors and their derivatives
depend linearly on the last errors and derivatives before it. So each task
sums up a block by a few products of sequences that hold for any beginning,
and one small step per series puts the sums of its blocks in order, adds up the
normal equations and moves the parameters. A series of a single block is fitted
at once, in a batch with others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketroad.functions.joins import salted_join
from marketroad.functions.metrics import ape
from marketroad.operators import arima
from marketroad.operators import forecasting as fc
from marketroad.operators.splits import exact_fraction
from marketroad.session import shared_dir

BLOCK = 1 << 14
#: Points before a block that its differences and lags reach back to: p + d at most.
CONTEXT = 8
#: Blocks that one task sums up in each step.
BLOCKS_PER_TASK = 32
ORDER = ["p", "d", "q"]
FIT = [*fc.SERIES, *ORDER]
STATE = "theta array<double>, trial array<double>, loss double, normal array<double>, slope array<double>, damping double, tries int, errors array<double>, status string"


def _stored(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def series_blocks(points: DataFrame, size: int = BLOCK) -> DataFrame:
    """``points`` (street, weekday, pos, value) as one row for each block of ``size`` positions.

    ``values`` begin at position ``first``, up to ``CONTEXT`` before the block's own
    ``start``. ``before`` and ``after`` are the nearest known points outside, which
    bridge gaps; ``begin`` and ``end`` are the series' first and last known positions.
    """
    value = F.when(~F.isnan("value"), F.col("value"))
    own = F.floor(F.col("pos") / size)
    also = F.when(F.col("pos") % size >= size - CONTEXT, own + 1)
    rows = points.select(*fc.SERIES, "pos", value.alias("value"), F.explode(F.array_compact(F.array(own, also))).alias("block"))
    packed = rows.groupBy(*fc.SERIES, "block").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("points"))
    packed = _stored(packed.where(F.element_at("points", -1)["pos"] >= F.col("block") * size))
    known = F.filter("points", lambda x: x["value"].isNotNull() & (x["pos"] >= F.col("block") * size))
    ends = packed.select(*fc.SERIES, "block", F.get(known, F.lit(0)).alias("head"), F.try_element_at(known, F.lit(-1)).alias("tail"))
    blocks = Window.partitionBy(*fc.SERIES).orderBy("block")  # two points for each block
    whole = blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = ends.select(
        *fc.SERIES, "block",
        F.last("tail", True).over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("head", True).over(blocks.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
        F.first("head", True).over(whole)["pos"].alias("begin"), F.last("tail", True).over(whole)["pos"].alias("end"),
        F.count(F.lit(1)).over(whole).alias("blocks"),
    )
    return packed.join(places, [*fc.SERIES, "block"]).select(
        *fc.SERIES, "block", "blocks", (F.col("block") * size).alias("start"), F.col("points")[0]["pos"].alias("first"),
        F.transform("points", lambda x: x["value"]).alias("values"), "before", "after", "begin", "end",
    )


def _bridged(row) -> tuple[int, np.ndarray, np.ndarray]:
    """First position, values without gaps and which of them are known, of a block between the series' known ends."""
    values = np.asarray(row.values, float)
    at = row.first + np.arange(len(values))
    inside = (at >= row.begin) & (at <= row.end)
    known = np.isfinite(values)
    near = [(p["pos"], p["value"]) for p in (row.before, row.after) if p is not None]
    points = sorted({*near, *zip(at[known].tolist(), values[known].tolist())})
    filled = np.interp(at[inside], *zip(*points)) if points else values[inside]
    return max(row.first, row.begin), filled, known[inside]


def _lagged(row, p: int, d: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's own differenced values beside the ``p`` before each, and which errors count."""
    first, values, known = _bridged(row)
    w = np.diff(values, d)
    whole = np.logical_and.reduce([known[i : i + len(w)] for i in range(d + 1)])
    at = first + d + np.arange(len(w))
    lags = np.column_stack([np.append(np.zeros(i), w[: max(0, len(w) - i)])[: len(w)] for i in range(p + 1)])
    own = at >= row.start
    return lags[own], (whole & (at >= row.begin + d + p))[own]


def _filtered(inputs: np.ndarray, scored: np.ndarray, ma: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """Sequences that follow the moving average: time by rows by sequences, after their ``initial`` values.

    The time is cut into stretches that run side by side, each after zeros. The
    echo of the values before a stretch is added once these are known.
    """
    (total, rows, width), q = inputs.shape, len(initial)
    if not q:
        return inputs * scored[:, :, None]
    steps = max(q, int(np.ceil(np.sqrt(total))))
    count = -(-total // steps)

    def cut(a: np.ndarray) -> np.ndarray:
        padded = np.pad(a, ((0, count * steps - total), (0, 0), (0, 0)))
        return padded.reshape(count, steps, rows, -1).swapaxes(0, 1)

    out = np.zeros((q + steps, count, rows, width + q))
    out[q:, ..., :width] = cut(inputs * scored[:, :, None])
    out[range(q), ..., range(width + q - 1, width - 1, -1)] = 1
    weights = cut(scored[:, :, None] * ma)
    for t in range(steps):
        for j in range(q):
            out[q + t] -= weights[t, ..., j, None] * out[q + t - j - 1]
    before, echoes = [initial], out[..., width:]
    for i in range(count):
        before.append(out[steps:, i, :, :width] + sum(echoes[steps:, i, :, m, None] * before[i][q - 1 - m] for m in range(q)))
    earlier = np.stack(before[:-1])
    found = out[q:, ..., :width] + sum(echoes[q:, ..., m, None] * earlier[:, q - 1 - m] for m in range(q))
    return np.concatenate((initial, found.swapaxes(0, 1).reshape(-1, rows, width)[:total]))


def _summaries(rows: list, p: int, d: int, q: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each block, products of its basic sequences, their last ``q`` values and the number of errors.

    The sequences: errors after zeros; the echo of each earlier error; the
    derivatives by each AR weight after zeros; by each MA weight after zeros; and
    the share of each earlier error in the latter.
    """
    parts = [_lagged(row, p, d) for row in rows]
    sizes = [len(scored) for _, scored in parts]
    lags, scored = np.zeros((max(sizes), len(rows), p + 1)), np.zeros((max(sizes), len(rows)))
    for i, (own, counts) in enumerate(parts):
        lags[: len(own), i], scored[: len(own), i] = own, counts
    theta = np.array([list(row.trial) for row in rows]).reshape(len(rows), p + q)
    ar, ma = theta[:, :p], theta[:, p:]
    errors = lags[:, :, :1] - (lags[:, :, 1:] * ar).sum(2, keepdims=True)
    inputs = np.concatenate((errors, np.zeros((*scored.shape, q)), -lags[:, :, 1:]), 2)
    initial = np.zeros((q, len(rows), inputs.shape[2]))
    for m in range(q):
        initial[q - 1 - m, :, 1 + m] = 1
    plain = _filtered(inputs, scored, ma, initial)
    back = [-plain[q - k - 1 : len(plain) - k - 1, :, : 1 + q] for k in range(q)]
    inner = np.concatenate([b[:, :, :1] for b in back] + [b[:, :, 1:] for b in back], 2) if q else np.zeros((*scored.shape, 0))
    sequences = np.concatenate((plain, _filtered(inner, scored, ma, np.zeros((q, *inner.shape[1:])))), 2)
    for i, size in enumerate(sizes):
        own = sequences[: q + size, i]
        yield own[q:].T @ own[q:], own[len(own) - q :], int(scored[:size, i].sum())


def _moved(blocks: pd.DataFrame, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Products of the errors and their derivatives over all blocks, and the last ``q`` values of each."""
    count = 1 + 2 * q + p + q * q
    state, total = np.zeros((q, 1 + p + q)), np.zeros((1 + p + q, 1 + p + q))
    for products, tail in zip(blocks["products"], blocks["tail"]):
        mix = np.zeros((1 + p + q, count))
        echo = state[::-1]  # latest first
        mix[:, 1 : 1 + q] = echo.T
        mix[range(1 + p + q), [0, *range(1 + q, 1 + q + p + q)]] = 1
        for k in range(q):
            mix[1 + p + k, 1 + 2 * q + p + k * q :][:q] = echo[:, 0]
        total += mix @ np.reshape(products, (count, count)) @ mix.T
        state = np.reshape(tail, (q, count)) @ mix.T
    return total, state


def _step(blocks: pd.DataFrame, p: int, q: int) -> dict:
    """Accept or refuse the tried parameters of one fit and choose the next ones, as the batched fit does."""
    blocks = blocks.sort_values("block")
    now, size = blocks.iloc[0], p + q
    total, state = _moved(blocks, p, q)
    new = {c: now[c] for c in ("theta", "trial", "loss", "normal", "slope", "damping", "errors")} | {"tries": now["tries"] + 1, "status": None}
    loss, old = total[0, 0], now["loss"]
    better = loss < old
    if better:
        new |= {"theta": now["trial"], "loss": loss, "normal": total[1:, 1:].ravel(), "slope": total[1:, 0], "errors": state[:, 0]}
    if now["tries"]:
        new["damping"] *= 0.2 if better else 6.0
    if blocks["scored"].sum() <= size:
        new["status"] = "too_short"
    elif not size or (better and old - loss <= 1e-7 * old < np.inf) or new["damping"] > 1e9 or min(loss, old) < 1e-18:
        new["status"] = "ok"
    elif new["tries"] > arima.MAX_STEPS:
        new["status"] = "not_converged"
    while new["status"] is None:
        normal = np.reshape(new["normal"], (size, size))
        ridge = new["damping"] * (np.diag(normal) + 1e-9)
        trial = np.asarray(new["theta"]) - np.linalg.solve(normal + np.diag(ridge), np.asarray(new["slope"]))
        if arima.stable(trial[None, :p])[0] and arima.stable(-trial[None, p:])[0]:
            new["trial"] = trial
            break
        new["damping"] *= 6.0
        if new["damping"] > 1e9:
            new["status"] = "ok"
    return new


def fit_blocks(blocks: DataFrame, specs: DataFrame) -> DataFrame:
    """Fit each of ``specs`` (street, weekday, p, d, q) to the blocks of its series.

    Returns the specs with ``theta`` (AR, then MA weights), the last ``errors``,
    ``loss`` and ``status``.
    """
    kinds = fc.ddl(specs, FIT)
    zeros = F.transform(F.sequence(F.lit(1), F.col("p") + F.col("q")), lambda _: F.lit(0.0))
    none = F.array().cast("array<double>")
    state = specs.select(
        *FIT, zeros.alias("theta"), zeros.alias("trial"), F.lit(float("inf")).alias("loss"), none.alias("normal"), none.alias("slope"),
        F.lit(1e-2).alias("damping"), F.lit(0).alias("tries"), none.alias("errors"), F.lit(None).cast("string").alias("status"),
    )
    columns = [*FIT, "theta", "trial", "loss", "normal", "slope", "damping", "tries", "errors", "status"]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (p, d, q), rows in batch.groupby(ORDER):
                found = list(_summaries(list(rows.itertuples()), int(p), int(d), int(q)))
                yield rows[[*columns, "block"]].assign(
                    products=[g.ravel() for g, _, _ in found], tail=[t.ravel() for _, t, _ in found], scored=[n for _, _, n in found]
                )

    def step(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([dict(zip(FIT, key)) | _step(rows, int(key[2]), int(key[4]))])[columns]

    schema, done = f"{kinds}, {STATE}", None
    state = _stored(state)
    while not state.isEmpty():
        # At most one row for each model and series of several blocks, so the blocks stay where they are.
        sums = blocks.join(F.broadcast(state), list(fc.SERIES)).mapInPandas(summarise, f"{schema}, block long, products array<double>, tail array<double>, scored long")
        state = _stored(sums.groupBy(*FIT).applyInPandas(step, schema))
        ended = state.where("status IS NOT NULL")
        done, state = ended if done is None else done.unionByName(ended), state.where("status IS NULL")
    return done if done is not None else state


def _continued(rows: DataFrame) -> DataFrame:
    """The first forecasts of each fit and the recurrence that continues them, from its series' last block."""
    kept = [*FIT, "horizon"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                p, d, q = order = int(row.p), int(row.d), int(row.q)
                _, values, _ = _bridged(row)
                theta, errors = np.asarray(row.theta, float), np.asarray(row.errors, float)
                fits = arima.Fits(
                    order, theta[None, :p], theta[None, p:], np.zeros(1), np.ones(1), np.array([row.status], object),
                    [np.diff(values, i)[-1:] for i in range(d)], np.diff(values, d)[None, -max(p, 1) :], errors[None, :],
                    np.array([row.cut - 1 - row.end]),
                )
                ahead, _ = arima.forecast(fits, sum(order) + 1)
                weights, constant = fits.recurrence(0)
                yield pd.DataFrame([{**{c: getattr(row, c) for c in kept}, "head": ahead[0], "weights": weights, "constant": constant, "status": row.status}])

    return rows.mapInPandas(run, f"{fc.ddl(rows, kept)}, head array<double>, weights array<double>, constant double, status string")


def compare_raw_series(
    split: DataFrame, models: Sequence[tuple[str, tuple[int, int, int], bool]] = fc.COMPARED_MODELS, fraction: float = 0.9, size: int = BLOCK
) -> DataFrame:
    """Mean MAPE of each model, without a constant, over the raw train rows of every series; ``rank`` 1 is the lowest.

    ``split`` is a validation split. The first ``fraction`` of a series' train rows
    is fitted, the rest forecast and scored where its value is known. Series without
    a forecast or a scored point count in ``series`` but not in ``fitted_series``.
    """
    train = split.where(F.col("part") == "train").select(*fc.SERIES, "pos", F.col(fc.METRIC).alias("value"))
    n = F.max("pos") + 1
    sizes = _stored(train.groupBy(*fc.SERIES).agg(n.alias("n"), F.floor(n * exact_fraction(fraction)).cast("long").alias("cut")))
    points = _stored(salted_join(train, sizes, fc.SERIES, "pos", "inner"))
    blocks = _stored(series_blocks(points.where("pos < cut"), size).where("start <= end"))
    orders = F.array(*(F.struct(*(F.lit(v).alias(c) for c, v in zip(ORDER, order))) for _, order, _ in models))
    specs = sizes.select(*fc.SERIES, "cut", (F.col("n") - F.col("cut")).alias("horizon"), F.inline(orders))
    one = blocks.where("blocks = 1").select(*fc.SERIES, F.col("values").alias("_values"))
    short = fc.fitted_orders(specs.join(one, list(fc.SERIES)).withColumn("include_mean", F.lit(False)))
    long = _stored(fc.spread(blocks.where("blocks > 1"), 1, BLOCKS_PER_TASK))  # read again for each step of the fits
    fits = fit_blocks(long, specs.join(long.select(*fc.SERIES).distinct(), list(fc.SERIES)).select(*FIT))
    last = long.where(F.col("end") < F.col("start") + size)
    chained = _continued(fits.join(specs, FIT).join(last, list(fc.SERIES)).where("status != 'too_short'"))
    forecasts = fc.long_forecasts(_stored(short.unionByName(chained)))
    actual = points.where("pos >= cut AND value IS NOT NULL AND NOT isnan(value)").select(
        *fc.SERIES, (F.col("pos") - F.col("cut") + 1).alias("step"), F.col("value").alias("actual")
    )
    scores = forecasts.join(actual, [*fc.SERIES, "step"]).groupBy(*FIT).agg(F.avg(ape(F.col("actual"), F.col("prediction"))).alias("mape"))
    summary = scores.groupBy(*ORDER).agg(F.count("mape").alias("fitted_series"), F.avg("mape").alias("mape"))
    totals = sizes.agg(F.count(F.lit(1)).alias("series")).join(actual.agg(F.count(F.lit(1)).alias("test_points")))
    names = split.sparkSession.createDataFrame([(label, *order) for label, order, _ in models], "model string, p int, d int, q int")
    rank = F.row_number().over(Window.orderBy(F.col("mape").asc_nulls_last(), "model")).cast("int")  # one row for each model
    return names.join(summary, ORDER, "left").join(totals).select(
        "model", "series", F.coalesce("fitted_series", F.lit(0)).alias("fitted_series"), "test_points", "mape", rank.alias("rank")
    )
