"""Customer segmentation jobs over the order database folder ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketroad.operators import segmentation as seg
from marketroad.session import run_dir
from marketroad.sources import export_csv, read_table, write_new_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def rfm_recency(spark: SparkSession, root: str, year: int = 1997, nth: int = 3) -> DataFrame:
    return seg.rfm_recency(_t(spark, root, "order_headers"), year, nth=nth).select("customer_id", "recency")


def rfm_frequency_monetary(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.rfm_frequency_monetary(_t(spark, root, "order_headers"), _t(spark, root, "order_details"), year)


def _scores(spark: SparkSession, root: str, year: int) -> DataFrame:
    orders, lines = _t(spark, root, "order_headers"), _t(spark, root, "order_details")
    return seg.rfm_scores(seg.rfm_recency(orders, year), seg.rfm_frequency_monetary(orders, lines, year))


def rfm_scores(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return _scores(spark, root, year).drop("order_id")


def rfm_classes(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.rfm_classes(_scores(spark, root, year)).select("customer_id", "rfm_class")


def rfm_segments(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.segmentation(_t(spark, root, "order_headers"), _t(spark, root, "order_details"), year)


def publish_segments(segments: DataFrame, table_path: str, csv_path: str, table_name: str | None = None) -> None:
    """Store the segments as a new table (refusing to overwrite; registered in
    the catalog as ``table_name`` when given) and export the stored rows as CSV
    with a header row and ``NULL`` for missing labels."""
    write_new_table(segments, table_path, table_name)
    export_csv(segments.sparkSession.read.parquet(table_path), csv_path)


def rfm_segmentation_publish(spark: SparkSession, root: str, out_dir: str | None = None, year: int = 1997) -> DataFrame:
    """Compute, store and export the segments; returns the stored table."""
    out_dir = out_dir or run_dir(spark, "rfm-segments")
    table_path = os.path.join(out_dir, "segments")
    publish_segments(rfm_segments(spark, root, year), table_path, os.path.join(out_dir, "segments_csv"))
    return spark.read.parquet(table_path)


def rfm_segments_conventional(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.conventional_segments(_t(spark, root, "order_headers"), _t(spark, root, "order_details"), year)


def segment_sizes(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.segment_sizes(rfm_segments(spark, root, year))


def customer_product_counts(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.customer_product_counts(
        _t(spark, root, "order_headers"),
        _t(spark, root, "order_details"),
        _t(spark, root, "products"),
        _t(spark, root, "categories"),
        year,
    )


def _stored_segments(spark: SparkSession, root: str, out_dir: str, year: int, segments_path: str | None) -> DataFrame:
    """The segments stored at ``segments_path``, or new ones written once below ``out_dir``."""
    path = segments_path or os.path.join(out_dir, "segments")
    if not segments_path:
        write_new_table(rfm_segments(spark, root, year), path)
    return spark.read.parquet(path)


def segment_purchases(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.segment_purchases(customer_product_counts(spark, root, year), rfm_segments(spark, root, year))


def segment_category_trends(
    spark: SparkSession, root: str, out_dir: str | None = None, year: int = 1997, k: int = 3, segments_path: str | None = None
) -> DataFrame:
    """Top categories per segment, stored as a new table; returns the stored rows."""
    out_dir = out_dir or run_dir(spark, "segment-categories")
    segments = _stored_segments(spark, root, out_dir, year, segments_path)
    path = os.path.join(out_dir, "segment_category_trends")
    write_new_table(seg.top_categories_by_segment(customer_product_counts(spark, root, year), segments, k), path)
    return spark.read.parquet(path)


def target_categories(spark: SparkSession, root: str, year: int = 1997, k: int = 3) -> DataFrame:
    counts = customer_product_counts(spark, root, year)
    return seg.target_categories(seg.top_categories_by_segment(counts, rfm_segments(spark, root, year), k))


def customer_supplier_counts(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.customer_supplier_counts(
        _t(spark, root, "order_headers"),
        _t(spark, root, "order_details"),
        _t(spark, root, "products"),
        _t(spark, root, "categories"),
        _t(spark, root, "suppliers"),
        year,
    )


def segment_supplier_purchases(spark: SparkSession, root: str, year: int = 1997) -> DataFrame:
    return seg.segment_supplier_purchases(rfm_segments(spark, root, year), customer_supplier_counts(spark, root, year))


def supplier_recommendations(
    spark: SparkSession, root: str, out_dir: str | None = None, year: int = 1997, k: int = 5, segments_path: str | None = None
) -> DataFrame:
    """Top suppliers per chosen category among segmented customers, stored as a
    new table; returns the stored rows."""
    out_dir = out_dir or run_dir(spark, "supplier-recommendations")
    segments = _stored_segments(spark, root, out_dir, year, segments_path)
    path = os.path.join(out_dir, "supplier_recommendations")
    write_new_table(seg.top_suppliers_by_category(customer_supplier_counts(spark, root, year), segments, k), path)
    return spark.read.parquet(path)


def segment_category_trends_conventional(spark: SparkSession, root: str, year: int = 1997, k: int = 3) -> DataFrame:
    """Top categories per textbook segment (latest order, distinct orders, high
    spend scores high), to compare with the case-study segments."""
    segments = rfm_segments_conventional(spark, root, year)
    return seg.top_categories_by_segment(customer_product_counts(spark, root, year), segments, k)


def supplier_recommendations_conventional(spark: SparkSession, root: str, year: int = 1997, k: int = 5) -> DataFrame:
    """Top suppliers per chosen category among customers with a textbook
    segment, to compare with the recommendations of the case-study segments."""
    segments = rfm_segments_conventional(spark, root, year)
    return seg.top_suppliers_by_category(customer_supplier_counts(spark, root, year), segments, k)


def segmentation_study(spark: SparkSession, root: str, out_dir: str | None = None, year: int = 1997) -> DataFrame:
    """The whole customer study: segments stored and exported once, and both rankings built on the stored segments.

    Writes three new tables and a CSV export below ``out_dir`` and refuses to
    overwrite earlier ones. Returns ``ranking`` (categories or suppliers),
    ``group_name``, ``item_name``, ``total_quantity`` and ``rank``.
    """
    out_dir = out_dir or run_dir(spark, "segmentation")
    path = os.path.join(out_dir, "segments")
    rfm_segmentation_publish(spark, root, out_dir, year)
    trends = segment_category_trends(spark, root, out_dir, year, segments_path=path)
    suppliers = supplier_recommendations(spark, root, out_dir, year, segments_path=path)

    def ranked(df: DataFrame, name: str, group: str, item: str) -> DataFrame:
        columns = F.col(group).alias("group_name"), F.col(item).alias("item_name")
        return df.select(F.lit(name).alias("ranking"), *columns, "total_quantity", "rank")

    return ranked(trends, "categories", "rfm_category", "category_name").unionByName(
        ranked(suppliers, "suppliers", "category_name", "company_name")
    )


def segment_migration(spark: SparkSession, root: str, first: int = 1997, second: int = 1998) -> DataFrame:
    """Every customer's textbook segment in two years; NULL for a year without a score."""
    before = rfm_segments_conventional(spark, root, first).select(
        "customer_id", F.col("rfm_class").alias("previous_class"), F.col("rfm_category").alias("previous_category")
    )
    after = rfm_segments_conventional(spark, root, second).select("customer_id", "rfm_class", "rfm_category")
    return before.join(after, "customer_id", "full")
