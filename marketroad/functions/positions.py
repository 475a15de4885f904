"""Row positions in a sort order, computed without gathering a group into one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends each
group to a single task; one street or customer holding a third of all rows
would then be one task. Here the rows are range-sorted across all tasks (a
hot group spans several partitions), numbered with
``monotonically_increasing_id`` and checkpointed, so that numbering and
counting read the same materialised rows. A small table of chunk sizes (one
row per partition and group present in it) gives each chunk its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketroad.session import shared_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def sorted_checkpoint(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` range-sorted by ``order`` and materialised in the session's
    checkpoint folder, with ``_mid`` (increasing in sort order) and ``_part``
    (the sorted partition) columns."""
    shared_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    return numbered.withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_SHIFT)).checkpoint(eager=True)


def positions_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "pos",
    total: str | None = None,
) -> DataFrame:
    """Add the 0-based position ``name`` of each row within its group of
    ``keys`` in the order ``order`` (and the group size as ``total``).

    With no keys the whole frame is one group. Rows tying on the whole
    order get distinct, arbitrary positions.
    """
    numbered = sorted_checkpoint(df, [*(F.col(k).asc_nulls_first() for k in keys), *order])
    chunk = ["_part", *keys]
    chunks = numbered.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first"))
    series = Window.partitionBy(*keys).orderBy("_part") if keys else Window.orderBy("_part")
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    offsets = chunks.select(
        *chunk,
        "_first",
        (F.sum("_size").over(series) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(whole).alias("_total"),
    )
    joined = numbered.join(offsets, [numbered[c].eqNullSafe(offsets[c]) for c in chunk]).select(
        numbered["*"], offsets["_first"], offsets["_offset"], offsets["_total"]
    )
    result = joined.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
    if total:
        result = result.withColumnRenamed("_total", total)
    return result.drop("_mid", "_part", "_first", "_offset", "_total")


# Width of the fixed row-id buckets used for integer order columns: a window
# never holds more than one bucket of one group (plus repeated rows).
BUCKET_WIDTH = 1 << 20


def positions_by_integer_order(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str = "pos",
    total: str | None = None,
    width: int = BUCKET_WIDTH,
) -> DataFrame:
    """As :func:`positions_in_groups` for an integer order column, without a
    sort sample or a checkpoint.

    Rows are cut into fixed-width buckets of the order column; a window
    numbers the rows of one group inside one bucket (at most ``width``
    distinct order values), and a small table of counts per group and bucket
    gives each bucket its offset. Everything is a deterministic function of
    the data, so a recomputed partition reproduces the same positions.
    """
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("long")
    rows = df.withColumn("_bucket", bucket)
    cell = [*keys, "_bucket"]
    counts = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("_size"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    offsets = counts.select(
        *cell,
        (F.sum("_size").over(by_group.orderBy("_bucket")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(by_group).alias("_total"),
    )
    local = F.row_number().over(Window.partitionBy(*cell).orderBy(F.col(order_col))) - 1
    result = rows.withColumn("_local", local).join(offsets, cell).withColumn(name, F.col("_offset") + F.col("_local"))
    if total:
        result = result.withColumnRenamed("_total", total)
    return result.drop("_bucket", "_local", "_offset", "_total", "_size")


def running_max_by_integer_order(
    df: DataFrame, order_col: str, value_col: str, name: str, width: int = BUCKET_WIDTH
) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among rows whose integer
    ``order_col`` is strictly smaller (NULL for the first rows).

    A maximum per fixed-width bucket, a prefix maximum over earlier buckets (one
    row per bucket), and a running maximum inside the bucket."""
    rows = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width)).cast("long"))
    per_bucket = rows.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    prefix = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    inside = Window.partitionBy("_bucket").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.max(value_col).over(inside))
        .join(prefix, "_bucket")
        .withColumn(name, F.greatest("_inside", "_before"))
        .drop("_bucket", "_inside", "_before")
    )
