"""Distinct customers of any period, estimated from stored daily summaries.

A summary is a HyperLogLog sketch of a day's customers. Sketches are also
merged for aligned runs of 2, 4, 8, ... days, so a period of any length takes
at most two sketches of each length instead of one for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers; estimates are off by about 0.8 % (one standard deviation).
REGISTERS = 14
#: Runs of up to 2**LEVELS days are merged.
LEVELS = 20


def daily_customers(orders: DataFrame) -> DataFrame:
    """``day``, and ``sketch`` of the customers who ordered then, for each day with an order."""
    return orders.where("order_date IS NOT NULL").groupBy(F.to_date("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(REGISTERS)).alias("sketch")
    )


def merged_runs(daily: DataFrame) -> DataFrame:
    """``level``, ``run`` and the ``sketch`` of the ``2**level`` days from day ``run * 2**level`` after 1970-01-01."""
    run = F.floor(F.unix_date("day") / F.pow(F.lit(2), F.col("level"))).cast("long")
    levels = daily.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    return levels.groupBy("level", run.alias("run")).agg(F.hll_union_agg("sketch").alias("sketch"))


def customers_in_periods(runs: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` with ``customers``, the estimated distinct customers from day ``first`` to day ``last``.

    Each pair of days is answered once. A period without orders, or one that
    ends before it begins, has 0.
    """

    def of_level(level):
        days = F.pow(F.lit(2), level)
        begin = F.ceil(F.unix_date("first") / days).cast("long")
        end = F.floor((F.unix_date("last") + 1) / days).cast("long")
        # What is left after longer runs have taken all that they can.
        odd = F.array(F.when(begin % 2 != 0, begin), F.when(end % 2 != 0, end - 1))
        return F.transform(F.when(begin < end, F.array_compact(odd)), lambda run: F.struct(level.alias("level"), run.alias("run")))

    asked = periods.select("first", "last").distinct()
    parts = F.flatten(F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), of_level)))
    found = asked.select("first", "last", F.inline(parts)).join(runs, ["level", "run"]).groupBy("first", "last").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    )
    return periods.join(found, ["first", "last"], "left").withColumn("customers", F.coalesce("customers", F.lit(0)).cast("long"))


def rolling_customers(daily: DataFrame, runs: DataFrame, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """For each ``day`` from the first to the last one, ``customers_<n>`` of the ``n`` days that end with it."""
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("last"))
    periods = days.withColumn("n", F.explode(F.array(*map(F.lit, lengths)))).withColumn("first", F.date_sub("last", F.col("n") - 1))
    columns = [F.max(F.when(F.col("n") == n, F.col("customers"))).alias(f"customers_{n}") for n in lengths]
    return customers_in_periods(runs, periods).groupBy(F.col("last").alias("day")).agg(*columns)
