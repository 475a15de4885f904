"""Sales report jobs over the order database folder ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketroad.functions.partitions import tasks_for
from marketroad.operators import approx, baskets, purchasing, sales, sales_mart, sketches, validation
from marketroad.operators.segmentation import rfm_frequency_monetary
from marketroad.session import run_dir
from marketroad.sources import SCHEMAS, read_table, read_tables, write_new_table
from marketroad.sources.sinks import latest_version, new_version, stored_in_buckets, write_clustered

DISCOUNTED_LINES_VIEW = "discounted_lines"
ORDER_INVOICES_VIEW = "order_invoices"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def monthly_active_customers(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return sales.monthly_active_customers(_t(spark, root, "order_headers"), year)


def employees_by_title(spark: SparkSession, root: str, title: str = "Sales Representative") -> DataFrame:
    return sales.employees_by_title(_t(spark, root, "employees"), title)


def top_order_lines(spark: SparkSession, root: str, year: int = 1997, month: int = 1, k: int = 5) -> DataFrame:
    return sales.top_order_lines(
        _t(spark, root, "order_details"), _t(spark, root, "products"), _t(spark, root, "order_headers"), year, month, k
    )


def product_buyers(
    spark: SparkSession, root: str, product: str = "Chai", year: int = 1997, month: int = 6, limit: int = 1000
) -> DataFrame:
    return sales.product_buyers(
        _t(spark, root, "order_details"),
        _t(spark, root, "products"),
        _t(spark, root, "order_headers"),
        _t(spark, root, "customers"),
        product,
        year,
        month,
        limit,
    )


def order_value_bands(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_value_bands(_t(spark, root, "order_details"))


def high_volume_customers(spark: SparkSession, root: str, year: int = 1997, threshold: int = 500) -> DataFrame:
    return sales.high_volume_customers(
        _t(spark, root, "customers"), _t(spark, root, "order_headers"), _t(spark, root, "order_details"), year, threshold
    )


def monthly_top_lines(spark: SparkSession, root: str, year: int = 1997, k: int = 5) -> DataFrame:
    return sales.monthly_top_lines(
        _t(spark, root, "order_headers"), _t(spark, root, "order_details"), _t(spark, root, "products"), year, k
    )


def discounted_lines(spark: SparkSession, root: str, view_name: str = DISCOUNTED_LINES_VIEW) -> DataFrame:
    """Publishes the priced lines as a temporary view and returns them."""
    return sales.discounted_lines(_t(spark, root, "order_details"), _t(spark, root, "products"), view_name)


def order_invoices(spark: SparkSession, root: str, view_name: str = ORDER_INVOICES_VIEW) -> DataFrame:
    """Publishes the invoice view and returns it."""
    return sales.order_invoices(_t(spark, root, "order_headers"), _t(spark, root, "customers"), view_name)


def invoice_lookup(spark: SparkSession, root: str, view_name: str = ORDER_INVOICES_VIEW):
    """Publish the invoice view and return a callable ``lookup(customer_id)`` that
    queries it with the id as a bound parameter."""
    order_invoices(spark, root, view_name)

    def lookup(customer_id: str) -> DataFrame:
        return sales.customer_invoices(spark, view_name, customer_id)

    return lookup


def customer_invoice_lookup(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """Invoice rows of ``customer_id``; by default the customer with the most orders.

    The default id is a single scalar computed by Spark and bound to the
    parameterised lookup.
    """
    lookup = invoice_lookup(spark, root)
    if customer_id is None:
        row = sales.busiest_customer_id(_t(spark, root, "order_headers")).first()
        customer_id = row["customer_id"] if row else ""
    return lookup(customer_id)


def category_monthly_revenue(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return sales.category_monthly_revenue(
        _t(spark, root, "order_headers"),
        _t(spark, root, "order_details"),
        _t(spark, root, "products"),
        _t(spark, root, "categories"),
        year,
    )


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return validation.orphan_order_lines(
        _t(spark, root, "order_details"), _t(spark, root, "order_headers"), _t(spark, root, "products")
    )


def orphan_order_customers(spark: SparkSession, root: str) -> DataFrame:
    return validation.orphan_order_customers(_t(spark, root, "order_headers"), _t(spark, root, "customers"))


def approx_monthly_active_customers(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return approx.approx_monthly_active_customers(_t(spark, root, "order_headers"), year)


def rolling_active_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct customers of the 7, 30 and 365 days up to each day.

    A sketch of each day's customers and those of longer runs of days are
    written as tables, ``days`` and ``runs``, below ``out_dir``.
    :func:`marketroad.operators.sketches.customers_in_periods` answers any other
    period from ``runs`` without the orders.
    """
    out_dir = out_dir or run_dir(spark, "customer-sketches")
    days, runs = os.path.join(out_dir, "days"), os.path.join(out_dir, "runs")
    write_new_table(sketches.daily_customers(_t(spark, root, "order_headers")), days)
    write_new_table(sketches.merged_runs(spark.read.parquet(days)), runs)
    return sketches.rolling_customers(spark.read.parquet(days), spark.read.parquet(runs))


def load_sales_mart(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write every order line with the details of its order, customer and product as a new version below ``out_dir``.

    The table ``lines`` is divided by ``problem``: lines of an unknown order or
    product are set aside under its name. Rows are clustered by customer.
    """
    names = ("order_details", "order_headers", "products", "categories", "suppliers", "customers")
    tables = read_tables(spark, root, *names)
    write_clustered(
        sales_mart.sales_lines(*tables.values()), os.path.join(new_version(out_dir), "lines"), "customer_id", "order_id",
        partition_by="problem", tasks=tasks_for(tables["order_details"]), complete=sales_mart.with_revenue,
    )


def sales_mart_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sales table of the newest version that :func:`load_sales_mart` wrote below ``out_dir``."""
    lines = spark.read.parquet(os.path.join(latest_version(spark, out_dir, "lines"), "lines"))
    return lines.where(F.col("problem") == sales_mart.NO_PROBLEM).select(*sales_mart.MART_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order lines that the newest version sets aside, as they were, with their ``problem``."""
    lines = spark.read.parquet(os.path.join(latest_version(spark, out_dir, "lines"), "lines"))
    return lines.where(F.col("problem") != sales_mart.NO_PROBLEM).select(*SCHEMAS["order_details"].names, "problem")


def sales_mart_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run :func:`load_sales_mart` and return the sales table it wrote."""
    out_dir = out_dir or run_dir(spark, "sales-mart")
    load_sales_mart(spark, root, out_dir)
    return sales_mart_lines(spark, out_dir)


def products_bought_together(spark: SparkSession, root: str, k: int = 5, min_orders: int = 5) -> DataFrame:
    """For each product, the ``k`` others that customers most often order with it, compared to chance."""
    filled = baskets.baskets(_t(spark, root, "order_details"), _t(spark, root, "products"))
    filled = stored_in_buckets(filled, run_dir(spark, "baskets"), "order_id")
    orders = filled.select("order_id").distinct().count()
    return baskets.bought_together(filled, orders, k, min_orders)


def stock_purchase_plan(spark: SparkSession, root: str) -> DataFrame:
    """Demand expected in the next 30 days and units to buy, for every product still sold."""
    path = run_dir(spark, "demand")
    write_new_table(purchasing.period_demand(_t(spark, root, "order_details"), _t(spark, root, "order_headers")), path)
    return purchasing.stock_purchase_plan(_t(spark, root, "products"), spark.read.parquet(path))


def approx_rfm_quintile_edges(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    fm = rfm_frequency_monetary(_t(spark, root, "order_headers"), _t(spark, root, "order_details"), year)
    return approx.approx_quantile_edges(fm.where(F.col("customer_id").isNotNull()), ("frequency", "amount"))


SALES_REPORTS = (
    "monthly_active_customers",
    "employees_by_title",
    "top_order_lines",
    "product_buyers",
    "order_value_bands",
    "high_volume_customers",
    "monthly_top_lines",
    "discounted_lines",
    "order_invoices",
    "customer_invoice_lookup",
)


def sales_report_batch(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run every sales report, publish the two views, call the invoice lookup, and
    write each result as a Parquet table under ``out_dir`` (default: a fresh
    folder below the session's shared folder).

    Returns ``(report, rows, path)`` for each written report, read back from
    the written tables.
    """
    out_dir = out_dir or run_dir(spark, "sales-reports")
    jobs = {name: globals()[name] for name in SALES_REPORTS}
    summaries = []
    for name, job in jobs.items():
        path = os.path.join(out_dir, name)
        job(spark, root).write.mode("errorifexists").parquet(path)
        summaries.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path"))
        )
    result = summaries[0]
    for other in summaries[1:]:
        result = result.unionByName(other)
    return result
