"""Data validation checks: dangling references, repeated and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.functions.positions import running_max_by_integer_order


def orphan_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product is unknown, with the problem named.

    Ids are unique in ``orders`` and ``products``; without an aggregation
    before the joins Spark can split the lines of a hot product."""
    has_order = orders.select("order_id").withColumn("_order", F.lit(True))
    has_product = products.select("product_id").withColumn("_product", F.lit(True))
    checked = lines.join(has_order, "order_id", "left").join(has_product, "product_id", "left")
    problem = (
        F.when(F.col("_order").isNull() & F.col("_product").isNull(), F.lit("missing_both"))
        .when(F.col("_order").isNull(), F.lit("missing_order"))
        .when(F.col("_product").isNull(), F.lit("missing_product"))
    )
    return (
        checked.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("order_id", "product_id", "unit_price", "quantity", "discount", "problem")
    )


def orphan_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is NULL or matches no customer exactly."""
    unknown = orders.join(customers.select("customer_id"), "customer_id", "left_anti")
    problem = F.when(F.col("customer_id").isNull(), F.lit("null_customer")).otherwise(F.lit("unknown_customer"))
    return unknown.select("order_id", "customer_id", problem.alias("problem"))


def duplicate_rows(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Distinct rows (all columns equal, NULL = NULL, NaN = NaN) occurring more
    than once, with their number of ``copies``."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(key, "copies")
    )


def out_of_order_rows(features: DataFrame, order: str = "row_id", time: str = "time") -> DataFrame:
    """Rows whose time is earlier than the latest time of any row before them in
    ``order``; ``behind_hours`` is how far behind, in whole hours."""
    marked = running_max_by_integer_order(features.select(order, time, "street"), order, time, "_latest")
    return marked.where(F.col(time) < F.col("_latest")).select(
        order,
        time,
        "street",
        F.timestamp_diff("HOUR", F.col(time), F.col("_latest")).cast("long").alias("behind_hours"),
    )
