"""Exact equal-count buckets (``NTILE``) without sorting the rows.

``F.ntile(k).over(Window.orderBy(...))`` is exact but moves every row into
one task. A bucket only depends on the last key of each bucket, though. Those
few keys are found by narrowing: a sample gives an interval around each, exact
counts tell how many keys lie before it, and the search goes on inside until an
interval is small enough to be sorted. Each row then compares its key with them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Keys that one task sorts.
SORTED_KEYS = 20_000


def _literal(key: Row, kind: StructType) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in zip(kind.names, key))).cast(kind)


def _picked(rows: DataFrame, places: Mapping[str, Sequence[int]]) -> dict[str, list[Column]]:
    """For each key column of ``rows``, the keys at the given places, from 0, of its order."""
    ordered = rows.agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in places))
    found = ordered.select(*(F.array(*(F.col(name)[place] for place in own)).alias(name) for name, own in places.items())).first()
    return {name: [_literal(key, rows.schema[name].dataType) for key in found[name]] for name in places}


def _keys_at(rows: DataFrame, name: str, ranks: Sequence[int], n: int, held: int) -> list[Column]:
    """The keys at the 1-based ``ranks`` among the ``n`` different keys in column ``name``."""
    if n <= held:
        return _picked(rows, {name: [rank - 1 for rank in ranks]})[name]
    slack = 2 * math.isqrt(held)  # four standard deviations of a rank in the sample
    around = [(max(0, rank * held // n - slack), min(held - 1, rank * held // n + slack)) for rank in ranks]
    sample = rows.select(name).orderBy(F.xxhash64(name)).limit(held)
    ends = _picked(sample, {name: [place for pair in around for place in pair]})[name]
    counts = rows.agg(*(F.count_if(F.col(name) < end).alias(f"c{i}") for i, end in enumerate(ends))).first()
    found = []
    for i, rank in enumerate(ranks):
        (low, high), (below, upto) = ends[2 * i : 2 * i + 2], counts[2 * i : 2 * i + 2]
        if rank <= below:
            inside, before, size = F.col(name) < low, 0, below
        elif rank <= upto:
            inside, before, size = (F.col(name) >= low) & (F.col(name) < high), below, upto - below
        else:
            inside, before, size = F.col(name) >= high, upto, n - upto
        found += _keys_at(rows.where(inside), name, [rank - before], size, held)
    return found


def add_ntiles(
    df: DataFrame, scores: Mapping[str, tuple[str, bool]], ties: Sequence[str], tiles: int, held: int = SORTED_KEYS
) -> DataFrame:
    """Add for each of ``scores``, name: (numeric column, descending), the NTILE(``tiles``) bucket of every row.

    Rows that are equal in the column follow ``ties``, ascending. NULLs sort as
    in Spark: last if descending, else first. With ``q, r = divmod(n, tiles)`` the
    first ``r`` of the buckets hold ``q + 1`` rows. Exact copies of a row count one by one.
    """
    measures = sorted({column for column, _ in scores.values()})
    rows = df.withColumn("_copy", F.row_number().over(Window.partitionBy(*ties).orderBy(*measures)))

    def key(column: str, descending: bool) -> Column:
        value, null = F.col(column), F.col(column).isNull()
        first = (null, -value) if descending else (~null, value)
        return F.struct(first[0].alias("null"), first[1].alias("value"), *ties, "_copy")

    keys = {name: key(*score) for name, score in scores.items()}
    kept = rows.select(*measures, *ties, "_copy").persist()
    try:
        n = kept.count()
        q, r = divmod(n, tiles)
        last = sorted({b * q + min(b, r) for b in range(1, tiles)} - {0})
        keyed = kept.select(*(own.alias(name) for name, own in keys.items()))
        if n <= held:
            edges = _picked(keyed, dict.fromkeys(keys, [rank - 1 for rank in last]))
        else:
            edges = {name: _keys_at(keyed, name, last, n, held) for name in keys}
    finally:
        kept.unpersist()
    buckets = {
        name: sum(((own > edge).cast("int") for edge in edges[name]), F.lit(1)).cast("int") for name, own in keys.items()
    }
    return rows.withColumns(buckets).drop("_copy")
