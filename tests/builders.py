"""Small typed DataFrames for hand-made cases."""

import datetime as dt
import decimal

from marketroad.sources.tables import SCHEMAS


def frame(spark, table, rows):
    """DataFrame of ``table``'s declared schema; each row is a dict of the
    columns it sets, the rest are NULL."""
    schema = SCHEMAS[table]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def money(x):
    return decimal.Decimal(str(x)).quantize(decimal.Decimal("0.0001"))


def frac(x):
    return decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def export_time(day, h):
    """Export text of 2023-03-(day) at hour h."""
    return f"2023-03-{day:02d} {h:02d}:00:00.000"
