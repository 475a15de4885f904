"""Sales and road-traffic analytics as composable Spark DataFrame jobs.

Modules:

* ``sources``    - declared schemas and readers for the order and traffic tables.
* ``functions``  - column-level helpers (strict time parsing, NaN handling,
  distributed quantiles, MAPE terms).
* ``operators``  - DataFrame-in, DataFrame-out reports: sales, segmentation,
  traffic profiling, splits, data validation, approximations, forecasting.
* ``plans``      - multi-step jobs that chain operators and publish tables.
* ``streaming``  - Structured Streaming versions of the ingest and the
  running aggregates.
"""

__all__ = ["session"]
