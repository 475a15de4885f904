"""Distinct customers of rolling and arbitrary periods, from stored sketches against exact counts."""

import datetime as dt
import os
import random

from marketroad.operators import sketches
from marketroad.plans import sales
from marketroad.sources import read_table
from tests.builders import frame


def exact(orders, first, last):
    return len({c for c, day in orders if c is not None and first <= day <= last})


def test_rolling_customers_of_the_order_table(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    found = sales.rolling_active_customers(spark, root, scratch + "/summaries").collect()
    rows = read_table(spark, root, "order_headers").where("order_date IS NOT NULL").select("customer_id", "order_date").collect()
    orders = [(r.customer_id, r.order_date.date()) for r in rows]
    first, last = min(day for _, day in orders), max(day for _, day in orders)
    assert sorted(r.day for r in found) == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for r in found[::29]:
        for n in (7, 30, 365):
            true = exact(orders, r.day - dt.timedelta(n - 1), r.day)
            assert abs(r[f"customers_{n}"] - true) <= 0.05 * true


def test_any_period_is_answered_from_the_stored_runs(spark, scratch):
    rng = random.Random(3)
    start = dt.date(1969, 11, 3)  # days before 1970 have negative numbers
    orders = [(rng.choice([None, *map(str, range(400))]), start + dt.timedelta(rng.choice(range(0, 300, 2)))) for _ in range(3000)]
    rows = [{"customer_id": c, "order_date": dt.datetime.combine(day, dt.time(9))} for c, day in orders] + [{"customer_id": "x"}]
    daily = sketches.daily_customers(frame(spark, "order_headers", rows))
    sketches.merged_runs(daily).write.parquet(scratch + "/runs")
    ends = [(start + dt.timedelta(a), start + dt.timedelta(b)) for a, b in [(0, 0), (1, 1), (-9, -2), (5, 4), (0, 299), (-500, 900)]]
    ends += [tuple(start + dt.timedelta(d) for d in sorted(rng.choices(range(300), k=2))) for _ in range(60)]
    periods = spark.createDataFrame([*ends, ends[0]], "first date, last date")
    found = sketches.customers_in_periods(spark.read.parquet(scratch + "/runs"), periods).collect()
    assert len(found) == len(ends) + 1
    for r in found:
        true = exact(orders, r.first, r.last)
        assert abs(r.customers - true) <= 0.05 * true


def test_no_orders(spark):
    daily = sketches.daily_customers(frame(spark, "order_headers", []))
    assert sketches.rolling_customers(daily, sketches.merged_runs(daily)).collect() == []
