"""Ordered train / validation / test splits of street-and-weekday series.

A series is all rows of one street and weekday; its order column (the
export's running ``row_id``) numbers it ``pos = 0 .. n-1``. Positions come
from :mod:`marketroad.functions.positions`: fixed-width buckets of an integer
order column (or a distributed range sort for other orders), so a busy
street's series is spread over many tasks instead of one.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketroad.functions.positions import positions_by_integer_order, positions_in_groups
from marketroad.operators.traffic import JAM_MEASURES, SERIES_KEYS, hourly_profile

SPLIT_COLUMNS = ("street", "weekday", "pos", "part", "row_id", "time", "hour", *JAM_MEASURES)


def exact_fraction(fraction: float):
    """The fraction as an exact decimal literal, so ``floor(fraction * n)`` has no
    binary rounding error."""
    return F.lit(decimal.Decimal(str(fraction)))


def number_series(
    features: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "row_id"
) -> DataFrame:
    """Rows with a non-null street, numbered ``pos`` within their series, with
    the series length ``n``."""
    rows = features.where(F.col("street").isNotNull())
    if isinstance(rows.schema[order].dataType, (T.LongType, T.IntegerType, T.ShortType)):
        return positions_by_integer_order(rows, keys, order, "pos", "n")
    return positions_in_groups(rows, keys, [F.col(order).asc()], "pos", "n")


def validation_split(
    features: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = "row_id",
    fraction: float = 0.8,
    overlap: bool = True,
) -> DataFrame:
    """One row per series row and part (``'train'`` / ``'validation'``).

    With ``cut = floor(fraction * n)``, train is ``pos <= cut`` when
    ``overlap`` (the row at ``cut`` is in both parts, and a one-row series is
    in both), else ``pos < cut``; validation is ``pos >= cut``.
    """
    numbered = number_series(features, keys, order)
    cut = F.floor(F.col("n") * exact_fraction(fraction))
    in_train = (F.col("pos") <= cut) if overlap else (F.col("pos") < cut)
    parts = F.array(
        F.when(in_train, F.lit("train")),
        F.when(F.col("pos") >= cut, F.lit("validation")),
    )
    return (
        numbered.withColumn("part", F.explode(parts))
        .where(F.col("part").isNotNull())
        .select(*keys, "pos", "part", "row_id", "time", "hour", *JAM_MEASURES)
    )


def training_profiles(split: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Hourly means of the train part of every series."""
    return hourly_profile(split.where(F.col("part") == "train"), keys)


def train_test_split(
    profiles: DataFrame, keys: Sequence[str] = SERIES_KEYS, fraction: float = 0.9, metric: str = "median_delay"
) -> DataFrame:
    """Disjoint ordered split of each hourly profile for model scoring.

    Profiles hold at most 24 points per series, so a window per series is
    bounded. ``part`` is ``'train'`` for ``pos < floor(fraction * n)``.
    """
    w = Window.partitionBy(*keys)
    numbered = profiles.withColumn("pos", (F.row_number().over(w.orderBy("hour")) - 1).cast("long")).withColumn(
        "n", F.count(F.lit(1)).over(w)
    )
    part = F.when(F.col("pos") < F.floor(F.col("n") * exact_fraction(fraction)), F.lit("train")).otherwise(F.lit("test"))
    return numbered.select(*keys, "pos", "hour", metric, part.alias("part"))


def series_inventory(split: DataFrame, profiles: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Size and time span of each series and of its parts."""
    sizes = split.groupBy(*keys).agg(
        (F.max("pos") + 1).alias("rows"),
        F.count_if(F.col("part") == "train").alias("train_rows"),
        F.count_if(F.col("part") == "validation").alias("validation_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    points = profiles.groupBy(*keys).agg(F.count(F.lit(1)).alias("profile_points"))
    return sizes.join(points, list(keys), "left").select(
        *keys,
        "rows",
        "train_rows",
        "validation_rows",
        F.coalesce(F.col("profile_points"), F.lit(0)).alias("profile_points"),
        "first_time",
        "last_time",
    )


def missing_profile_hours(profiles: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Hours 0-23 absent from each profile that has at least one hour."""
    day = profiles.select(*keys).distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return day.join(profiles.select(*keys, "hour"), [*keys, "hour"], "left_anti")
