"""Sketch-based aggregates for very large tables. Each is a mergeable partial
aggregate (HyperLogLog++, Greenwald-Khanna quantile summaries), so skewed
groups are combined map-side and only small sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketroad.functions.nulls import nan_to_null
from marketroad.functions.times import year_range

QUINTILE_FRACTIONS = (0.2, 0.4, 0.6, 0.8)


def approx_monthly_active_customers(orders: DataFrame, year: int = 1997, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month of ``year`` (relative standard deviation ``rsd``)."""
    return (
        orders.where(year_range("order_date", year))
        .groupBy(F.month("order_date").cast("int").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))
    )


def approx_quantile_edges(
    df: DataFrame, measures: tuple[str, ...], fractions: tuple[float, ...] = QUINTILE_FRACTIONS, accuracy: int = 10_000
) -> DataFrame:
    """``(measure, fraction, edge)``: approximate quantiles of each measure;
    the rank error is at most ``1 / accuracy`` of the row count."""
    fr = list(fractions)
    sketches = df.agg(
        *(F.percentile_approx(F.col(m).cast("double"), fr, accuracy).alias(m) for m in measures)
    )
    rows = F.array(
        *(
            F.struct(F.lit(m).alias("measure"), F.lit(f).alias("fraction"), F.col(m)[i].alias("edge"))
            for m in measures
            for i, f in enumerate(fr)
        )
    )
    return sketches.select(F.explode(rows).alias("e")).select("e.measure", "e.fraction", "e.edge")


def approx_street_delay_percentiles(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per street: exact number of delay values and approximate median and 90th percentile."""
    delay = nan_to_null(F.col("median_delay"))
    return (
        features.where(F.col("street").isNotNull())
        .select("street", delay.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("street")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("d", [0.5, 0.9], accuracy).alias("p"))
        .select("street", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))
    )
