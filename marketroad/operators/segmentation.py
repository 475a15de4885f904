"""Recency / frequency / monetary (RFM) segmentation and the purchase rankings built on it.

Defaults reproduce the original case study: recency is measured from the
customer's *third*-latest distinct order time, frequency counts order lines,
the monetary amount ignores discounts, and all three quintiles sort
descending (so f = 1 and m = 1 are the heaviest buyers). Keyword options give
the textbook variant (:func:`conventional_segments`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketroad.functions.quantiles import add_ntiles
from marketroad.functions.times import year_range

# Segment rules, first match wins; each bracket is a digit range for r, f and m in turn.
DEFAULT_RULES: tuple[tuple[str, str], ...] = (
    ("[4-5][4-5][4-5]", "Best Customers"),
    ("[2-4][3-4][4-5]", "Loyal Customers"),
    ("[3-5][1-3][1-3]", "Potential Loyalist"),
    ("[4-5][1-3][1-3]", "New Customers"),
    ("[2-3][2-3][2-4]", "Need Attention/Hibernating"),
    ("111", "Lost"),
)

# Categories picked for supplier recommendations, matched exactly.
CHOSEN_CATEGORIES = ("Confections", "Beverages", "Dairy Products")
EXCLUDED_SEGMENT = "Need Attention/Hibernating"


def rfm_recency(
    orders: DataFrame, year: int = 1997, as_of: dt.date | None = None, nth: int = 3, dedupe: bool = False
) -> DataFrame:
    """``(customer_id, recency, order_id)``: calendar days from the ``nth``-latest
    distinct order time of the year to ``as_of`` (default: 31 December of ``year``).

    Distinct order times are dense-ranked latest first per customer; every
    order at rank ``nth`` gives a row, so two orders at that time give two
    rows unless ``dedupe``. Orders without a customer form one more group.
    Customers with fewer than ``nth`` distinct times are absent. The rank
    filter is a per-group limit that Spark applies before the shuffle, so a
    customer with a large share of all orders sends at most its top ``nth``
    times (plus ties) per task across the network.
    """
    as_of = as_of or dt.date(year, 12, 31)
    ranked = (
        orders.where(year_range("order_date", year))
        .select("customer_id", "order_id", "order_date")
        .withColumn(
            "_rank", F.dense_rank().over(Window.partitionBy("customer_id").orderBy(F.desc("order_date")))
        )
        .where(F.col("_rank") <= nth)
        .where(F.col("_rank") == nth)
    )
    result = ranked.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.to_date("order_date")).cast("int").alias("recency"),
        "order_id",
    )
    if dedupe:
        result = result.groupBy("customer_id", "recency").agg(F.min("order_id").alias("order_id"))
    return result


def rfm_frequency_monetary(
    orders: DataFrame, lines: DataFrame, year: int = 1997, frequency: str = "lines"
) -> DataFrame:
    """``(customer_id, frequency, amount)`` over the lines of the year's orders.

    ``frequency='lines'`` counts order lines; ``'orders'`` counts distinct
    orders with lines. ``amount`` is the undiscounted value in exact decimals.
    Lines are first reduced per order (map-side combine), then joined to the
    year's orders on the aggregate's own partitioning.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("_value"),
    )
    year_orders = orders.where(year_range("order_date", year)).select("order_id", "customer_id")
    freq = F.sum("_lines") if frequency == "lines" else F.count(F.lit(1))
    return (
        per_order.join(year_orders, "order_id")
        .groupBy("customer_id")
        .agg(freq.cast("long").alias("frequency"), F.sum("_value").cast("decimal(38,4)").alias("amount"))
    )


def rfm_scores(recency: DataFrame, fm: DataFrame, tiles: int = 5, high_is_good: bool = False) -> DataFrame:
    """Quintiles r, f and m of every recency row that has frequency and amount.

    One row per recency row (an inner join on customer id), so a doubled
    customer stays doubled. Each score is an exact NTILE; ties break by customer id, then the order id behind
    the recency row. By default all three sort descending; ``high_is_good``
    sorts frequency and amount ascending so that 5 is the heaviest buyer.
    """
    joined = recency.join(fm, "customer_id")
    measures = {"r": ("recency", True), "f": ("frequency", not high_is_good), "m": ("amount", not high_is_good)}
    scored = add_ntiles(joined, measures, ["customer_id", "order_id"], tiles)
    return scored.select("customer_id", "recency", "frequency", "amount", "r", "f", "m", "order_id")


def rfm_classes(scores: DataFrame) -> DataFrame:
    """Three-digit class text such as ``'511'`` for each scored row."""
    return scores.select(
        "customer_id", F.concat_ws("", "r", "f", "m").alias("rfm_class"), *(["order_id"] if "order_id" in scores.columns else [])
    )


def rule_regex(pattern: str) -> str:
    """Anchored regular expression of a SQL Server ``LIKE`` pattern made of
    digit ranges and digits (``[4-5][1-3]1``)."""
    return "^" + pattern + "$"


def segment_label(rfm_class: F.Column, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> F.Column:
    """Label of the first rule whose pattern matches the class, else NULL."""
    expr = None
    for pattern, label in rules:
        cond = rfm_class.rlike(rule_regex(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def rfm_segments(classes: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """``(customer_id, rfm_class, rfm_category)`` for each class row."""
    return classes.select("customer_id", "rfm_class", segment_label(F.col("rfm_class"), rules).alias("rfm_category"))


def segmentation(orders: DataFrame, lines: DataFrame, year: int = 1997, nth: int = 3) -> DataFrame:
    """Recency, frequency/monetary, quintiles, classes and segments in one plan."""
    scores = rfm_scores(rfm_recency(orders, year, nth=nth), rfm_frequency_monetary(orders, lines, year))
    return rfm_segments(rfm_classes(scores))


def conventional_segments(orders: DataFrame, lines: DataFrame, year: int = 1997, tiles: int = 5) -> DataFrame:
    """Textbook RFM: latest order time, distinct orders, high spend scores high.

    One row per customer with a non-null id and at least one line in the
    year. Quintile ties break by customer id.
    """
    latest = (
        orders.where(year_range("order_date", year) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("_latest"))
        .select("customer_id", F.datediff(F.lit(dt.date(year, 12, 31)), F.to_date("_latest")).cast("int").alias("recency"))
    )
    fm = rfm_frequency_monetary(orders, lines, year, frequency="orders").where(F.col("customer_id").isNotNull())
    joined = latest.join(fm, "customer_id")
    measures = {"r": ("recency", True), "f": ("frequency", False), "m": ("amount", False)}
    scored = add_ntiles(joined, measures, ["customer_id"], tiles)
    return rfm_segments(rfm_classes(scored.select("customer_id", "r", "f", "m")))


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Rows and distinct customers per segment label (NULL label included)."""
    return segments.groupBy("rfm_category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").cast("long").alias("customers")
    )


def _year_lines_with_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame, year: int
) -> DataFrame:
    year_orders = orders.where(year_range("order_date", year)).select("order_id", "customer_id")
    named = products.select("product_id", "product_name", "category_id", "supplier_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    return lines.select("order_id", "product_id").join(year_orders, "order_id").join(named, "product_id")


def customer_product_counts(
    orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame, year: int = 1997
) -> DataFrame:
    """Order lines per customer, product name and category name in ``year``.

    ``quantity`` counts lines, not units. Names are grouped as stored, so
    products sharing a name merge. The product side is joined by Spark's
    size-checked broadcast when small, by a sort-merge join otherwise.
    """
    return (
        _year_lines_with_products(orders, lines, products, categories, year)
        .groupBy("customer_id", "product_name", "category_name")
        .agg(F.count(F.lit(1)).alias("quantity"))
        .select("customer_id", "quantity", "product_name", "category_name")
    )


def labelled(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("rfm_category").isNotNull()).select("customer_id", "rfm_category")


def segment_purchases(counts: DataFrame, segments: DataFrame) -> DataFrame:
    """Product line counts of customers in a named segment; each segment row of a
    customer gives its own copy of the customer's counts."""
    return counts.join(labelled(segments), "customer_id").select(
        "customer_id", "quantity", "product_name", "category_name", "rfm_category"
    )


def _dense_top(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    totals = df.groupBy(group, item).agg(F.sum("quantity").cast("long").alias("total_quantity"))
    ranked = totals.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(group).orderBy(F.desc("total_quantity"))).cast("int")
    )
    return ranked.where(F.col("rank") <= k)


def _summed(counts: DataFrame, items: Sequence[str], segments: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Line counts of labelled customers per label and item.

    Both sides are added up per customer first; a customer with several segment
    rows counts once for each of them.
    """
    bought = counts.groupBy("customer_id", *items).agg(F.sum("quantity").alias("_lines"))
    copies = labelled(segments).groupBy("customer_id", *labels).agg(F.count(F.lit(1)).alias("_copies"))
    return bought.join(copies, "customer_id").select(*labels, *items, (F.col("_lines") * F.col("_copies")).alias("quantity"))


def top_categories_by_segment(counts: DataFrame, segments: DataFrame, k: int = 3) -> DataFrame:
    """Per segment, the categories with the largest line counts; ties share a
    rank (dense), so more than ``k`` rows can come back."""
    totals = _summed(counts, ["category_name"], segments, ["rfm_category"])
    return _dense_top(totals, "rfm_category", "category_name", k).select(
        "rfm_category", "category_name", "total_quantity", "rank"
    )


def target_categories(top: DataFrame, exclude: str = EXCLUDED_SEGMENT) -> DataFrame:
    return top.where(F.col("rfm_category") != F.lit(exclude))


def customer_supplier_counts(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    year: int = 1997,
) -> DataFrame:
    """As :func:`customer_product_counts`, also keyed by the product's supplier name."""
    return (
        _year_lines_with_products(orders, lines, products, categories, year)
        .join(suppliers.select("supplier_id", "company_name"), "supplier_id")
        .groupBy("customer_id", "product_name", "category_name", "company_name")
        .agg(F.count(F.lit(1)).alias("quantity"))
        .select("customer_id", "quantity", "product_name", "category_name", "company_name")
    )


def segment_supplier_purchases(
    segments: DataFrame, counts: DataFrame, categories: Sequence[str] = CHOSEN_CATEGORIES
) -> DataFrame:
    """Supplier line counts of segmented customers in the chosen categories
    (every segment kept)."""
    return (
        labelled(segments)
        .join(counts.where(F.col("category_name").isin(list(categories))), "customer_id")
        .select("customer_id", "rfm_category", "quantity", "product_name", "category_name", "company_name")
    )


def top_suppliers_by_category(
    counts: DataFrame, segments: DataFrame, k: int = 5, categories: Sequence[str] = CHOSEN_CATEGORIES
) -> DataFrame:
    """Per chosen category, the supplier names with the largest line counts among labelled customers (dense rank)."""
    chosen = counts.where(F.col("category_name").isin(list(categories)))
    totals = _summed(chosen, ["category_name", "company_name"], segments, [])
    return _dense_top(totals, "category_name", "company_name", k).select(
        "company_name", "category_name", "total_quantity", "rank"
    )
