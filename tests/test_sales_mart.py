"""The wide sales table, baskets, purchases, and tables laid out for joins and lookups."""

import datetime as dt
import os
import random
from marketroad.operators import baskets, purchasing
from marketroad.plans import sales
from marketroad.sources import SCHEMAS, read_table
from tests.builders import frame, frac, money, ts


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def rows_read(df):
    """Rows that come out of the only scan of ``df``."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.children().size():
        node = node.children().apply(0)
    return node.metrics().apply("numOutputRows").value()


def order_tables(spark, folder):
    """A few made-up orders, written as tables."""
    rows = {
        "customers": [("AAAAAA", "First"), ("BBBBBB", "Second"), ("bbbbbb", "Third"), ("CCCCCC", None)],
        "order_headers": [(1, "aaaaaa "), (2, "BBBBBB"), (3, "Bbbbbb"), (4, None), (5, "nobody"), (6, "cccccc")],
        "products": [(1, "Chai", 1, 1), (2, "Tofu", 9, None)],
        "categories": [(1, "Beverages")],
        "suppliers": [(1, "Maker")],
        "order_details": [(o, 1, money(2), 3, frac(0.25)) for o in (1, 1, 2, 3, 4, 5, 6, 7)] + [(1, 2, money(1), 0, frac(0)), (1, 8, money(1), 1, frac(0)), (7, 8, money(1), 1, frac(0))],
    }
    columns = {"products": ("product_id", "product_name", "supplier_id", "category_id"), "order_details": SCHEMAS["order_details"].names}
    for name, values in rows.items():
        names = columns.get(name, SCHEMAS[name].names[:2])
        frame(spark, name, [dict(zip(names, row)) for row in values]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_mart_mends_customers_and_sets_unknown_lines_aside(spark, scratch):
    order_tables(spark, scratch)
    out = os.path.join(scratch, "mart")
    for _ in range(2):  # a second run replaces the first
        mart = sales.sales_mart_load(spark, scratch, out)
    found = {(r["order_id"], r["customer_id"], r["company_name"]) for r in mart.collect()}
    assert found == {
        (1, "AAAAAA", "First"), (2, "BBBBBB", "Second"), (3, "Bbbbbb", None), (4, None, None), (5, "nobody", None), (6, "CCCCCC", None),
    }
    assert mart.count() == 8
    tofu = mart.where("product_name = 'Tofu'").first()
    assert (tofu["category_name"], tofu["supplier_name"], tofu["revenue"]) == (None, None, 0)
    assert str(mart.where("order_id = 2").first()["revenue"]) == "4.500000"
    aside = sales.quarantined_lines(spark, out)
    assert sorted((r["order_id"], r["product_id"], r["problem"]) for r in aside.collect()) == [
        (1, 8, "missing_product"), (7, 1, "missing_order"), (7, 8, "missing_both"),
    ]
    lines = read_table(spark, scratch, "order_details")
    together = mart.select(lines.columns).unionAll(aside.drop("problem"))
    assert together.exceptAll(lines).isEmpty() and lines.exceptAll(together).isEmpty()


def test_ties_of_lift_go_to_the_smaller_product(spark):
    lines = [{"order_id": o, "product_id": p} for o in range(12) for p in ((1, 4, 3) if o < 6 else (9,))] * 2
    products = frame(spark, "products", [{"product_id": p} for p in (1, 3, 4, 9)])
    filled = baskets.baskets(frame(spark, "order_details", lines), products)
    found = baskets.bought_together(filled, 12, k=1).orderBy("product_id").collect()
    assert [tuple(r) for r in found] == [(1, 3, 6, 1.0, 2.0, 1), (3, 1, 6, 1.0, 2.0, 1), (4, 1, 6, 1.0, 2.0, 1)]


def test_purchases_cover_demand_and_forecasts_beat_the_last_period(spark):
    # Made-up sales at a steady level for each product, with chance around it.
    chance = random.Random(5)
    orders = [{"order_id": d, "order_date": ts(1997, 1, 1) + dt.timedelta(days=d)} for d in range(400)]
    lines = [
        {"order_id": d, "product_id": p, "quantity": chance.randint(0, 4 * p)}
        for d in range(400) for p in range(1, 30) if chance.random() < 0.2
    ]
    products = [
        {"product_id": p, "discontinued": p == 3, "units_in_stock": None if p % 2 else 10 * p, "reorder_level": p} for p in range(1, 32)
    ]
    demand = purchasing.period_demand(frame(spark, "order_details", lines), frame(spark, "order_headers", orders)).cache()
    plan = {r["product_id"]: r for r in purchasing.stock_purchase_plan(frame(spark, "products", products), demand).collect()}
    assert set(plan) == set(range(1, 32)) - {3}
    last, before = ({p: sum(x["quantity"] for x in lines if x["product_id"] == p and a <= x["order_id"] < a + 30) for p in plan} for a in (370, 340))
    assert {p: r["last_demand"] for p, r in plan.items()} == last
    assert sum((r["last_forecast"] - last[p]) ** 2 for p, r in plan.items()) < sum((before[p] - last[p]) ** 2 for p in plan)
    for p, r in plan.items():
        left = (0 if p % 2 else 10 * p) + r["order_quantity"] - r["forecast"]
        assert left >= p and (r["order_quantity"] == 0 or left - 1 < p)
    assert (plan[31]["forecast"], plan[31]["order_quantity"]) == (0, 31)


def test_purchases_without_any_order(spark):
    demand = purchasing.period_demand(frame(spark, "order_details", []), frame(spark, "order_headers", []))
    plan = purchasing.stock_purchase_plan(frame(spark, "products", [{"product_id": 1, "discontinued": False}]), demand)
    assert [tuple(r) for r in plan.collect()] == [(1, None, 0.0, 0, 0.0, 0)]
