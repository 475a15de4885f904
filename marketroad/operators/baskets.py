"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketroad.functions.joins import salted_join


def baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each order's distinct known products, with ``product_orders``, the number of orders that contain the product."""
    known = lines.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi").distinct()
    orders = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    return salted_join(known, orders, ["product_id"], "order_id", "inner")


def _share_digits(part: Column, whole: Column) -> list[Column]:
    """The first 36 decimal places of ``part / whole`` as two integers, enough to order such fractions exactly."""
    long = "decimal(19,0)"
    digits, whole = F.lit(10**18).cast(long), whole.cast(long)
    first = part.cast(long) * digits
    rest = (first % whole).cast(long) * digits
    return [F.call_function("div", x, whole) for x in (first, rest)]


def bought_together(filled: DataFrame, orders: int, k: int = 5, min_orders: int = 5) -> DataFrame:
    """For each product, the ``k`` others that share most orders with it compared to chance.

    ``filled`` comes from :func:`baskets` and covers ``orders`` orders; stored in
    buckets of ``order_id`` it is joined to itself without a shuffle. Pairs need
    ``min_orders`` common orders and a lift over 1; equal lifts are ranked by
    the other product's id. Products that are in fewer orders are left out
    before pairs are made. An order of n products makes n * (n - 1) / 2 pairs,
    which are counted where they arise.
    """
    often = filled.where(F.col("product_orders") >= min_orders)
    a = often.select("order_id", F.col("product_id").alias("a"), F.col("product_orders").alias("a_orders"))
    b = often.select("order_id", F.col("product_id").alias("b"), F.col("product_orders").alias("b_orders"))
    wide = "decimal(19,0)"
    pairs = (
        a.join(b, "order_id").where("a < b")
        .groupBy("a", "b", "a_orders", "b_orders").agg(F.count(F.lit(1)).alias("shared_orders"))
        .where(F.col("shared_orders") >= min_orders)
        .where(F.col("shared_orders").cast(wide) * F.lit(orders).cast(wide) > F.col("a_orders").cast(wide) * F.col("b_orders").cast(wide))
        .withColumn("lift", F.col("shared_orders") * F.lit(float(orders)) / (F.col("a_orders").cast("double") * F.col("b_orders")))
    )

    def seen_from(one: str, other: str) -> Column:
        return F.struct(
            F.col(one).alias("product_id"), F.col(other).alias("other_product_id"),
            F.col(f"{one}_orders").alias("own"), F.col(f"{other}_orders").alias("others"),
        )

    both = pairs.select(F.explode(F.array(seen_from("a", "b"), seen_from("b", "a"))).alias("p"), "shared_orders", "lift")
    both = both.select("p.*", "shared_orders", "lift")
    # Among the pairs of one product, lift grows with the shared part of the other's orders.
    high, low = _share_digits(F.col("shared_orders"), F.col("others"))
    best = Window.partitionBy("product_id").orderBy(high.desc(), low.desc(), "other_product_id")
    return both.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select(
        "product_id", "other_product_id", "shared_orders",
        (F.col("shared_orders") / F.col("own")).alias("confidence"), "lift", "rank",
    )
