"""Stable assignment of rows to shards by jump consistent hashing.

A key jumps forward through the shard numbers, from ``b`` to
``floor((b + 1) / u)`` for a fresh uniform ``u`` in (0, 1], and stays at the
last number below the shard count. The uniforms depend on the key and the jump
alone, so with one more shard a key either stays or moves into the new shard.
No ring or table is kept, and everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps computed for every row. A key needs about ln(shards) of them; the few
#: keys that need more (none in practice) go on to the exact bound.
USUAL_JUMPS = 40


def jump_shard(keys: Sequence[Column], shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a row with these key columns."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, step: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*keys, step), 33)
        ahead = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / (bits + 1)).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), ahead.alias("next"))
        ).otherwise(state)

    def after(start: Column, first: int, last: int) -> Column:
        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), start, jump)

    zero = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    usual = after(zero, 1, min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        usual = F.when(usual["next"] < shards, after(usual, USUAL_JUMPS + 1, shards)).otherwise(usual)
    return usual["at"].cast("int")


def assign_shards(
    docs: DataFrame,
    shards: int,
    key_cols: Sequence[str] = ("doc_id",),
    shard: str = "shard",
    grown: str | None = None,
) -> DataFrame:
    """``docs`` with the column ``shard``, and with ``grown`` the shard that the
    row would have if there were one shard more.

    Rows with equal keys share a shard; NULL is a key value like any other.
    Existing columns of these names are replaced.
    """
    keys = [F.col(c) for c in key_cols]
    out = docs.withColumn(shard, jump_shard(keys, shards))
    return out.withColumn(grown, jump_shard(keys, shards + 1)) if grown else out


def slots_in_shards(rows: DataFrame, id_col: str, shard: str = "shard", name: str = "slot", blocks: int = 4096) -> DataFrame:
    """``rows`` with a gapless position ``name`` from 0 in each shard.

    A shard is too large for one task, so it is cut into ``blocks`` blocks by a
    hash of the id. A window numbers the rows of a block, and the small table
    of block sizes gives each block its offset. Rows that repeat an id get
    places of their own.
    """
    cut = rows.withColumn("_block", F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.lit(blocks)).cast("int"))
    sizes = cut.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(id_col)) - 1
    return (
        cut.withColumn("_inside", inside)
        .join(offsets, [shard, "_block"])
        .withColumn(name, (F.col("_offset") + F.col("_inside")).cast("long"))
        .drop("_block", "_offset", "_inside")
    )
