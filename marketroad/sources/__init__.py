"""Readers with declared schemas for the order database and the traffic exports."""

from marketroad.sources.csv_exports import read_traffic_csv
from marketroad.sources.tables import (
    SCHEMAS,
    read_table,
    read_tables,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_tables",
    "read_traffic_csv",
]
