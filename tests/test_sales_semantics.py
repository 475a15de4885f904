"""Hand-made cases for the sales reports and segmentation."""

import datetime as dt
import itertools
import re

from pyspark.sql import functions as F
from marketroad.functions.quantiles import add_ntiles
from marketroad.operators import sales, segmentation as seg
from tests.builders import frac, frame, money, ts


def test_recency_uses_third_latest_distinct_time_and_drops_short_histories(spark):
    orders = frame(
        spark,
        "order_headers",
        [
            {"order_id": 1, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 1)},
            {"order_id": 2, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 11)},
            {"order_id": 3, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 21)},
            {"order_id": 4, "customer_id": "BBBBBB", "order_date": ts(1997, 5, 1)},
            {"order_id": 5, "customer_id": "BBBBBB", "order_date": ts(1997, 6, 1)},
        ],
    )
    rows = seg.rfm_recency(orders).select("customer_id", "recency").collect()
    assert [tuple(r) for r in rows] == [("AAAAAA", 30)]


def test_two_orders_at_the_nth_time_double_the_customer_unless_deduplicated(spark):
    base = [
        {"order_id": 1, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 1)},
        {"order_id": 2, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 11)},
        {"order_id": 3, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 21)},
        {"order_id": 6, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 1)},
    ]
    orders = frame(spark, "order_headers", base)
    assert seg.rfm_recency(orders).count() == 2
    assert seg.rfm_recency(orders, dedupe=True).count() == 1


def test_time_of_day_counts_for_ranking_but_not_for_days(spark):
    orders = frame(
        spark,
        "order_headers",
        [
            {"order_id": 1, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 1, 9)},
            {"order_id": 2, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 1, 15)},
            {"order_id": 3, "customer_id": "AAAAAA", "order_date": ts(1997, 12, 1, 18)},
        ],
    )
    assert [tuple(r) for r in seg.rfm_recency(orders).select("recency", "order_id").collect()] == [(30, 1)]


def test_frequency_counts_lines_and_amount_ignores_discount(spark):
    orders = frame(spark, "order_headers", [{"order_id": 1, "customer_id": "AAAAAA", "order_date": ts(1997, 3, 3)}])
    lines = frame(
        spark,
        "order_details",
        [
            {"order_id": 1, "product_id": 1, "unit_price": money(10), "quantity": 2, "discount": frac(0.5)},
            {"order_id": 1, "product_id": 2, "unit_price": money(5), "quantity": 4, "discount": frac(0.5)},
        ],
    )
    row = seg.rfm_frequency_monetary(orders, lines).collect()[0]
    assert (row["frequency"], float(row["amount"])) == (2, 40.0)
    products = frame(
        spark,
        "products",
        [
            {"product_id": 1, "product_name": "Chai", "category_id": 1, "discontinued": False},
            {"product_id": 2, "product_name": "Chang", "category_id": 1, "discontinued": False},
        ],
    )
    categories = frame(spark, "categories", [{"category_id": 1, "category_name": "Beverages"}])
    counts = seg.customer_product_counts(orders, lines, products, categories).collect()
    assert sorted((r["product_name"], r["quantity"]) for r in counts) == [("Chai", 1), ("Chang", 1)]


def test_quintiles_of_seven_rows_put_the_biggest_spender_first(spark):
    df = spark.createDataFrame([(f"C{i}", float(i * 10)) for i in range(7)], "customer_id string, amount double")
    scored = add_ntiles(df, {"m": ("amount", True)}, ["customer_id"], 5).collect()
    sizes = sorted([sum(1 for r in scored if r["m"] == b) for b in range(1, 6)], reverse=True)
    assert sizes == [2, 2, 1, 1, 1]
    assert next(r["m"] for r in scored if r["customer_id"] == "C6") == 1


def test_segment_rules_over_all_classes(spark):
    classes = spark.createDataFrame(
        [("c", "".join(map(str, d))) for d in itertools.product(range(1, 6), repeat=3)],
        "customer_id string, rfm_class string",
    )
    counts = {r["rfm_category"]: r["count"] for r in seg.rfm_segments(classes).groupBy("rfm_category").count().collect()}
    assert counts == {
        "Best Customers": 8,
        "Loyal Customers": 10,
        "Potential Loyalist": 27,
        "Need Attention/Hibernating": 6,
        "Lost": 1,
        None: 73,
    }


def test_top_lines_break_ties_by_order_id_under_any_partitioning(spark):
    orders = frame(spark, "order_headers", [{"order_id": i, "order_date": ts(1997, 1, 5)} for i in range(1, 7)])
    lines = frame(
        spark,
        "order_details",
        [{"order_id": i, "product_id": 1, "unit_price": money(1), "quantity": 9, "discount": frac(0)} for i in range(6, 0, -1)],
    ).repartition(4)
    products = frame(spark, "products", [{"product_id": 1, "product_name": "Chai", "discontinued": False}])
    got = [r["order_id"] for r in sales.top_order_lines(lines, products, orders).collect()]
    assert got == [1, 2, 3, 4, 5]


def test_value_bands_are_right_closed_and_per_line(spark):
    values = [100, 100.01, 250, 500, 500.01]
    lines = frame(
        spark,
        "order_details",
        [{"order_id": i, "product_id": 1, "unit_price": money(v), "quantity": 1, "discount": frac(0)} for i, v in enumerate(values)],
    )
    got = {r["band"]: r["orders"] for r in sales.order_value_bands(lines).collect()}
    assert got == {"<=100": 1, "100<x<=250": 2, "250<x<=500": 1, ">500": 1}
    null_band = spark.range(1).select(sales.line_value_band(F.lit(None).cast("double")).alias("b")).first()["b"]
    assert null_band == ">500"


def test_high_volume_is_strictly_above_the_threshold(spark):
    customers = frame(
        spark,
        "customers",
        [{"customer_id": c, "company_name": n} for c, n in [("AAAAAA", "Five Hundred"), ("BBBBBB", "Five Hundred One"), ("CCCCCC", "Idle")]],
    )
    orders = frame(
        spark,
        "order_headers",
        [{"order_id": 1, "customer_id": "AAAAAA", "order_date": ts(1997, 2, 2)}, {"order_id": 2, "customer_id": "BBBBBB", "order_date": ts(1997, 2, 2)}],
    )
    lines = frame(
        spark,
        "order_details",
        [
            {"order_id": 1, "product_id": 1, "unit_price": money(1), "quantity": 500, "discount": frac(0)},
            {"order_id": 2, "product_id": 1, "unit_price": money(1), "quantity": 501, "discount": frac(0)},
        ],
    )
    got = [tuple(r) for r in sales.high_volume_customers(customers, orders, lines).collect()]
    assert got == [("Five Hundred One", 501)]


def test_rankings_keep_ties_and_count_a_doubled_customer_twice(spark):
    counts = spark.createDataFrame(
        [("A", "Beverages", "Acme", 5), ("A", "Condiments", "Acme", 9), ("B", "Beverages", "Best", 10), ("C", "Beverages", "Coop", 99)],
        "customer_id string, category_name string, company_name string, quantity long",
    )
    segments = spark.createDataFrame([("A", "Lost"), ("A", "Lost"), ("B", "Lost"), ("B", "New"), ("C", None)], "customer_id string, rfm_category string")
    got = {tuple(r) for r in seg.top_categories_by_segment(counts, segments, 1).collect()}
    assert got == {("Lost", "Beverages", 20, 1), ("New", "Beverages", 10, 1)}
    got = {tuple(r) for r in seg.top_suppliers_by_category(counts, segments, 1).collect()}
    assert got == {("Best", "Beverages", 20, 1)}
    got = {tuple(r) for r in seg.top_categories_by_segment(counts, segments, 2).where("rfm_category = 'Lost'").collect()}
    assert got == {("Lost", "Beverages", 20, 1), ("Lost", "Condiments", 18, 2)}


def test_purchases_are_counted_by_names_and_joined_to_segments(spark):
    orders = frame(spark, "order_headers", [
        {"order_id": 1, "customer_id": "A", "order_date": ts(1997, 5, 1)},
        {"order_id": 2, "customer_id": "A", "order_date": ts(1998, 5, 1)},
        {"order_id": 3, "customer_id": None, "order_date": ts(1997, 5, 1)},
    ])
    lines = frame(spark, "order_details", [{"order_id": o, "product_id": p} for o, p in ((1, 1), (1, 2), (1, 2), (1, 3), (1, 9), (2, 1), (3, 1))])
    products = frame(spark, "products", [
        {"product_id": 1, "product_name": "Tea", "category_id": 1, "supplier_id": 7},
        {"product_id": 2, "product_name": "Tea", "category_id": 1, "supplier_id": 8},
        {"product_id": 3, "product_name": "Jam", "category_id": None, "supplier_id": 7},
    ])
    categories = frame(spark, "categories", [{"category_id": 1, "category_name": "Beverages"}])
    suppliers = frame(spark, "suppliers", [{"supplier_id": 7, "company_name": "Acme"}, {"supplier_id": 8, "company_name": "Best"}])
    counts = seg.customer_product_counts(orders, lines, products, categories)
    assert {tuple(r) for r in counts.collect()} == {("A", 3, "Tea", "Beverages"), (None, 1, "Tea", "Beverages")}
    by_supplier = seg.customer_supplier_counts(orders, lines, products, categories, suppliers)
    assert {tuple(r) for r in by_supplier.collect()} == {
        ("A", 1, "Tea", "Beverages", "Acme"), ("A", 2, "Tea", "Beverages", "Best"), (None, 1, "Tea", "Beverages", "Acme")
    }
    segments = spark.createDataFrame([("A", "Lost"), ("A", "Lost"), ("B", "New")], "customer_id string, rfm_category string")
    assert [tuple(r) for r in seg.segment_purchases(counts, segments).collect()] == [("A", 3, "Tea", "Beverages", "Lost")] * 2
    assert seg.segment_supplier_purchases(segments, by_supplier).count() == 4


def test_invoice_lookup_binds_the_id_as_a_parameter(spark):
    orders = frame(spark, "order_headers", [{"order_id": 1, "customer_id": "AAAAAA", "order_date": ts(1997, 2, 2)}])
    customers = frame(spark, "customers", [{"customer_id": "AAAAAA", "company_name": "Alfa"}])
    sales.order_invoices(orders, customers, "invoices_case")
    assert sales.customer_invoices(spark, "invoices_case", "AAAAAA").count() == 1
    # A made-up id that would change the statement if it were spliced into the SQL text.
    assert sales.customer_invoices(spark, "invoices_case", "x' OR '1'='1").count() == 0


def test_as_of_date_is_a_parameter(spark):
    orders = frame(
        spark,
        "order_headers",
        [{"order_id": i, "customer_id": "AAAAAA", "order_date": ts(1997, 6, d)} for i, d in enumerate([1, 2, 3])],
    )
    row = seg.rfm_recency(orders, as_of=dt.date(1997, 6, 30)).first()
    assert row["recency"] == 29
