"""Declared schemas and readers.

Every table is read with an explicit ``StructType`` so that a changed export
fails loudly instead of silently re-typing a column, and so that streaming
readers (which cannot infer) share the batch definition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
FRACTION = T.DecimalType(4, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Sales side: a wholesale trader's order database.
    "categories": _schema(
        ("category_id", T.LongType()),
        ("category_name", T.StringType()),
        ("description", T.StringType()),
    ),
    "suppliers": _schema(
        ("supplier_id", T.LongType()),
        ("company_name", T.StringType()),
        ("contact_name", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("phone", T.StringType()),
        ("homepage", T.StringType()),
    ),
    "products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("supplier_id", T.LongType()),
        ("category_id", T.LongType()),
        ("quantity_per_unit", T.StringType()),
        ("unit_price", MONEY),
        ("units_in_stock", T.IntegerType()),
        ("units_on_order", T.IntegerType()),
        ("reorder_level", T.IntegerType()),
        ("discontinued", T.BooleanType()),
    ),
    "customers": _schema(
        ("customer_id", T.StringType()),
        ("company_name", T.StringType()),
        ("contact_name", T.StringType()),
        ("contact_title", T.StringType()),
        ("address", T.StringType()),
        ("city", T.StringType()),
        ("region", T.StringType()),
        ("postal_code", T.StringType()),
        ("country", T.StringType()),
        ("phone", T.StringType()),
        ("fax", T.StringType()),
    ),
    "employees": _schema(
        ("employee_id", T.LongType()),
        ("last_name", T.StringType()),
        ("first_name", T.StringType()),
        ("title", T.StringType()),
        ("title_of_courtesy", T.StringType()),
        ("birth_date", T.TimestampNTZType()),
        ("hire_date", T.TimestampNTZType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("reports_to", T.LongType()),
    ),
    "order_headers": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.StringType()),
        ("employee_id", T.LongType()),
        ("order_date", T.TimestampNTZType()),
        ("required_date", T.TimestampNTZType()),
        ("shipped_date", T.TimestampNTZType()),
        ("ship_via", T.LongType()),
        ("freight", MONEY),
        ("ship_name", T.StringType()),
        ("ship_city", T.StringType()),
        ("ship_country", T.StringType()),
    ),
    "order_details": _schema(
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("unit_price", MONEY),
        ("quantity", T.IntegerType()),
        ("discount", FRACTION),
    ),
    # Traffic side: hourly aggregate exports; ``time`` arrives as text.
    "jams": _schema(
        ("row_id", T.LongType()),
        ("time", T.StringType()),
        ("city", T.StringType()),
        ("street", T.StringType()),
        ("end_node", T.StringType()),
        ("level", T.IntegerType()),
        ("median_length", T.DoubleType()),
        ("median_speed_kmh", T.DoubleType()),
        ("median_delay", T.DoubleType()),
        ("total_records", T.LongType()),
    ),
    "irregularities": _schema(
        ("row_id", T.LongType()),
        ("time", T.StringType()),
        ("city", T.StringType()),
        ("street", T.StringType()),
        ("severity", T.IntegerType()),
        ("median_length", T.DoubleType()),
        ("median_speed", T.DoubleType()),
        ("median_delay_seconds", T.DoubleType()),
        ("median_regular_speed", T.DoubleType()),
        ("total_records", T.LongType()),
    ),
    "alerts": _schema(
        ("row_id", T.LongType()),
        ("time", T.StringType()),
        ("city", T.StringType()),
        ("street", T.StringType()),
        ("type", T.StringType()),
        ("subtype", T.StringType()),
        ("reliability", T.IntegerType()),
        ("total_records", T.LongType()),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def stream_path(root: str, name: str) -> str:
    """A pattern for streaming readers that matches table ``name`` alone, be it one
    file or a folder that new files arrive in (a plain path has to be a folder)."""
    return os.path.join(root, f"{name}.parque[t]")
