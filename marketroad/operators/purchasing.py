"""Expected demand for products, and how many units to buy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketroad.functions.partitions import spread, tasks_for

PERIOD = 30
#: How much a period counts in the level of all sales, compared with the one after it; 1 gives the plain mean.
FADING = (1.0, 0.85, 0.7, 0.5, 0.3)
#: Latest periods on which these are compared.
TRIALS = 12
#: The same for a product's part of all sales, which changes more slowly.
PART_FADING = 0.9


def period_demand(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``units`` ordered of each product in 30-day periods: ``age`` 0 ends with the day of the
    last order, 1 lies before it, and so on. ``days`` is 30, or less in the period of the first order."""
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", F.to_date("order_date").alias("day"))
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if last else 0
    age = F.floor(F.datediff(F.lit(last), "day") / PERIOD).cast("int")
    tasks = tasks_for(lines)
    ordered = spread(lines.select("order_id", "product_id", "quantity"), tasks, "order_id")
    aged = ordered.join(spread(dated, tasks, "order_id"), "order_id").select("product_id", age.alias("age"), "quantity")
    sold = spread(aged, tasks, "product_id").groupBy("product_id", "age").agg(F.sum("quantity").alias("units"))
    return sold.withColumn("days", F.least(F.lit(PERIOD), days - F.col("age") * PERIOD))


def _level(units: np.ndarray, days: np.ndarray, fading: float) -> float:
    """Demand of 30 days as a mean of periods, latest first, in which earlier ones count less."""
    weights = fading ** np.arange(len(units))
    return float(PERIOD * (weights @ units) / (weights @ days)) if len(units) else 0.0


def expected_level(units: np.ndarray, days: np.ndarray) -> float:
    """Demand of the next 30 days: the mean that would have forecast the latest periods best."""

    def error(fading: float) -> float:
        # The earliest period may be short, so none is judged by it alone.
        trials = range(min(TRIALS, len(units) - 2))
        return sum((units[i] - _level(units[i + 1 :], days[i + 1 :], fading)) ** 2 for i in trials)

    return _level(units, days, min(FADING, key=error))


def stock_purchase_plan(products: DataFrame, demand: DataFrame) -> DataFrame:
    """Units to buy of every product that is still sold, for the 30 days after the last order.

    ``forecast`` is the product's part of the demand expected for all products
    together. ``order_quantity`` keeps stock and open purchases at the reorder
    level after it. ``last_forecast`` is the same for the latest 30 days, from
    orders before them, beside their ``last_demand``. ``demand`` comes from
    :func:`period_demand` and is read twice.
    """
    totals = {row["age"]: row for row in demand.groupBy("age").agg(F.sum("units").alias("units"), F.max("days").alias("days")).collect()}
    periods = max(totals, default=-1) + 1
    units = np.array([totals[i]["units"] if i in totals else 0 for i in range(periods)], float)
    days = np.array([totals[i]["days"] if i in totals else PERIOD for i in range(periods)], float)

    def forecast(skip: int) -> Column:
        """From the periods after the ``skip`` latest."""
        all_sold = float(PART_FADING ** np.arange(skip, periods) @ units[skip:])
        scale = expected_level(units[skip:], days[skip:]) / all_sold if all_sold else 0.0
        sold = F.when(F.col("age") >= skip, F.col("units") * F.pow(F.lit(PART_FADING), "age"))
        return F.coalesce(F.sum(sold), F.lit(0.0)) * scale

    expected = demand.groupBy("product_id").agg(
        forecast(0).alias("forecast"),
        forecast(1).alias("last_forecast"),
        F.coalesce(F.sum(F.when(F.col("age") == 0, F.col("units"))), F.lit(0)).alias("last_demand"),
    )

    def count(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("long")

    short = count("reorder_level") + F.ceil("forecast") - count("units_in_stock") - count("units_on_order")
    return (
        products.where(~F.col("discontinued")).join(expected, "product_id", "left")
        .fillna(0, ["forecast", "last_forecast", "last_demand"])
        .select(
            "product_id", "supplier_id", "forecast", F.greatest(short, F.lit(0)).cast("long").alias("order_quantity"),
            "last_forecast", "last_demand",
        )
    )
