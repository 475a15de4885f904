"""Ad hoc sales reports over the order database.

Every function takes DataFrames with the columns of the declared schemas in
:mod:`marketroad.sources.tables` and returns a lazy DataFrame. Text keys are
compared exactly: case and trailing blanks matter. Year and month filters
are half-open literal ranges so that they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketroad.functions.partitions import spread, tasks_for
from marketroad.functions.times import month_range, year_range

# Value bands of an order line, right-closed: (upper edge, label) then the open top band.
BAND_EDGES = (100, 250, 500)


def monthly_active_customers(orders: DataFrame, year: int = 1997) -> DataFrame:
    """Distinct buying customers per month of ``year``; months without orders are absent.

    A month whose orders all lack a customer gives 0. The distinct count is
    planned by Spark as an aggregation on (month, customer) followed by a
    count per month, so a customer with a large share of orders is collapsed
    by the map-side partial aggregate before it is shuffled.
    """
    return (
        orders.where(year_range("order_date", year))
        .groupBy(F.month("order_date").cast("int").alias("month"))
        .agg(F.count_distinct("customer_id").cast("long").alias("customers"))
    )


def employees_by_title(employees: DataFrame, title: str = "Sales Representative") -> DataFrame:
    """Employees whose title equals ``title`` exactly."""
    return employees.where(F.col("title") == F.lit(title)).select("last_name", "first_name", "title")


def _existing_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name")


def top_order_lines(
    lines: DataFrame, products: DataFrame, orders: DataFrame, year: int = 1997, month: int = 1, k: int = 5
) -> DataFrame:
    """The ``k`` single order lines with the largest quantity in one month.

    Lines are ranked one by one (a product can repeat); ties go to the smaller
    order id, then product id. Spark plans this as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps only its own best ``k``.
    """
    month_orders = orders.where(month_range("order_date", year, month)).select("order_id", "order_date")
    return (
        lines.select("order_id", "product_id", "quantity")
        .join(month_orders, "order_id")
        .join(_existing_products(products), "product_id")
        .orderBy(F.desc("quantity"), F.asc("order_id"), F.asc("product_id"))
        .limit(k)
        .select("order_id", "quantity", "product_name", "order_date")
    )


def product_buyers(
    lines: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    product: str = "Chai",
    year: int = 1997,
    month: int = 6,
    limit: int = 1000,
) -> DataFrame:
    """Order lines of every product named ``product`` in one month, with the buyer.

    One row per line, so a buyer and a repeated line repeat. The first
    ``limit`` rows by order id then product id are kept.
    """
    named = products.where(F.col("product_name") == F.lit(product)).select("product_id", "product_name")
    month_orders = orders.where(month_range("order_date", year, month)).select(
        "order_id", "order_date", "customer_id"
    )
    return (
        lines.select("order_id", "product_id")
        .join(named, "product_id")
        .join(month_orders, "order_id")
        .join(customers.select("customer_id", "company_name"), "customer_id")
        .orderBy(F.asc("order_id"), F.asc("product_id"))
        .limit(limit)
        .select("order_id", "product_name", "order_date", "company_name")
    )


def line_value_band(value: F.Column, edges: tuple[int, ...] = BAND_EDGES) -> F.Column:
    """Right-closed band label of an order-line value; NULL falls in the top band."""
    labels = [f"<={edges[0]}"] + [f"{lo}<x<={hi}" for lo, hi in zip(edges, edges[1:])]
    expr = F.when(value <= edges[0], F.lit(labels[0]))
    for (lo, hi), label in zip(zip(edges, edges[1:]), labels[1:]):
        expr = expr.when(value <= hi, F.lit(label))
    return expr.otherwise(F.lit(f">{edges[-1]}"))


def order_value_bands(lines: DataFrame, edges: tuple[int, ...] = BAND_EDGES) -> DataFrame:
    """Distinct orders per band of line value (price times quantity, before discount).

    Bands apply per line, so an order with lines in several bands counts in each.
    """
    value = F.col("unit_price") * F.col("quantity")
    return (
        lines.select("order_id", line_value_band(value, edges).alias("band"))
        .groupBy("band")
        .agg(F.count_distinct("order_id").cast("long").alias("orders"))
    )


def _units_per_customer(orders: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Units ordered per customer id in ``year``.

    Lines are summed per order before the join: that aggregate is partitioned
    on ``order_id`` already, so the join reuses it, and the map-side combine
    shrinks the largest table by its lines-per-order factor before any shuffle.
    """
    units_per_order = lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    year_orders = orders.where(year_range("order_date", year)).select("order_id", "customer_id")
    return (
        units_per_order.join(year_orders, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("units").alias("units"))
    )


def high_volume_customers(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, year: int = 1997, threshold: int = 500
) -> DataFrame:
    """Company names whose ordered units in ``year`` exceed ``threshold``, largest first.

    Grouping is by the stored company name, so namesakes with different ids merge.
    """
    return (
        _units_per_customer(orders, lines, year)
        .join(customers.select("customer_id", "company_name"), "customer_id")
        .groupBy("company_name")
        .agg(F.sum("units").cast("long").alias("quantity"))
        .where(F.col("quantity") > threshold)
        .orderBy(F.desc("quantity"), F.asc("company_name"))
    )


def monthly_top_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, year: int = 1997, k: int = 5
) -> DataFrame:
    """For each month of ``year``, the ``k`` single lines with the largest quantity.

    The filter on ``row_number`` lets Spark insert a partial per-month limit
    before the shuffle (``WindowGroupLimit``), so no month's lines are ever
    gathered into one task.
    """
    year_orders = orders.where(year_range("order_date", year)).select(
        "order_id", F.month("order_date").cast("int").alias("month")
    )
    ranked = (
        lines.select("order_id", "product_id", "quantity")
        .join(year_orders, "order_id")
        .join(_existing_products(products), "product_id")
        .withColumn(
            "_rn",
            F.row_number().over(
                Window.partitionBy("month").orderBy(F.desc("quantity"), F.asc("order_id"), F.asc("product_id"))
            ),
        )
    )
    return ranked.where(F.col("_rn") <= k).select("month", "product_name", "quantity")


def discounted_lines(lines: DataFrame, products: DataFrame, view_name: str | None = None) -> DataFrame:
    """Every line of a known product with its per-unit price after discount.

    ``discount_price = unit_price * (1 - discount)`` in exact decimals. With
    ``view_name`` the result is also published as a temporary view.
    """
    result = lines.join(_existing_products(products), "product_id").select(
        "order_id",
        "product_id",
        "product_name",
        "unit_price",
        "discount",
        (F.col("unit_price") * (F.lit(1) - F.col("discount"))).cast("decimal(25,6)").alias("discount_price"),
    )
    if view_name:
        result.createOrReplaceTempView(view_name)
    return result


def order_invoices(orders: DataFrame, customers: DataFrame, view_name: str | None = None) -> DataFrame:
    """Orders of known customers with the company name and the three order dates.

    With ``view_name`` the result is also published as a temporary view.
    """
    result = orders.join(customers.select("customer_id", "company_name"), "customer_id").select(
        "customer_id", "company_name", "order_id", "order_date", "required_date", "shipped_date"
    )
    if view_name:
        result.createOrReplaceTempView(view_name)
    return result


def customer_invoices(spark: SparkSession, view_name: str, customer_id: str) -> DataFrame:
    """Invoice rows of one customer, looked up in the published invoice view.

    The id is a bound parameter of the SQL statement, never spliced into its text.
    """
    return spark.sql(
        f"SELECT * FROM {view_name} WHERE customer_id = :customer_id",
        args={"customer_id": customer_id},
    )


def busiest_customer_id(orders: DataFrame) -> DataFrame:
    """One-row DataFrame with the non-null customer id that has the most orders
    (ties: smallest id)."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("customer_id"))
        .limit(1)
        .select("customer_id")
    )


def category_monthly_revenue(
    orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame, year: int = 1997
) -> DataFrame:
    """Per month of ``year`` and category name: distinct orders, order lines and
    revenue after discount, ``unit_price * quantity * (1 - discount)``, in exact
    decimals. Lines of unknown products or categories are left out.

    Lines are summed per order and category first, where the join by order has
    brought them together, so distinct orders need no shuffle of their own.
    """
    tasks = tasks_for(lines)
    year_orders = orders.where(year_range("order_date", year)).select(
        "order_id", F.month("order_date").cast("int").alias("month")
    )
    named = products.select("product_id", "category_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    revenue = F.col("unit_price") * F.col("quantity") * (F.lit(1) - F.col("discount"))
    sold = spread(lines, tasks, "product_id").join(spread(named, tasks, "product_id"), "product_id")
    sold = sold.select("order_id", "category_name", revenue.alias("revenue"))
    return (
        spread(sold, tasks, "order_id").join(spread(year_orders, tasks, "order_id"), "order_id")
        .groupBy("order_id", "month", "category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
        .groupBy("month", "category_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        )
    )
