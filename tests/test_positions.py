"""Distributed positions and NTILE buckets equal their single-partition window forms."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketroad.functions.positions import (
    positions_by_integer_order,
    positions_in_groups,
    running_max_by_integer_order,
)
from marketroad.functions.quantiles import add_ntiles


@settings(max_examples=12, deadline=None)
@given(
    values=st.lists(st.integers(0, 5), min_size=1, max_size=60),
    parts=st.integers(1, 7),
    tiles=st.integers(1, 7),
)
def test_ntile_matches_the_window_function(spark, values, parts, tiles):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(parts)
    order = [F.desc("v"), F.asc("id")]
    ours = {r["id"]: r["b"] for r in add_ntiles(df, {"b": ("v", True)}, ["id"], tiles).collect()}
    window = {r["id"]: r["b"] for r in df.select("id", F.ntile(tiles).over(Window.orderBy(*order)).alias("b")).collect()}
    assert ours == window


def test_ntile_of_many_rows_with_ties_nulls_and_copies(spark):
    """More rows than one task sorts, so the bucket edges are narrowed down."""
    rows = spark.range(5000).select(
        (F.col("id") % 1700).cast("string").alias("id"),
        F.when(F.col("id") % 1700 % 90 != 7, F.col("id") % 1700 % 3).alias("few"),
        (F.xxhash64(F.col("id") % 1700) % 100000).cast("decimal(20,2)").alias("many"),
    )
    found = add_ntiles(rows, {"a": ("few", True), "b": ("many", False), "c": ("few", False)}, ["id"], 7, held=100)
    window = rows.select(
        "*", *(F.ntile(7).over(Window.orderBy(order, "id")).alias(name) for name, order in (("a", F.desc("few")), ("b", F.asc("many")), ("c", F.asc("few"))))
    )
    for name in "abc":  # copies of a row are alike, so the buckets are compared as a whole
        assert sorted(found.select("id", name).collect()) == sorted(window.select("id", name).collect())


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 1000)), min_size=1, max_size=80, unique_by=lambda r: r[1]))
def test_positions_in_groups_match_row_number(spark, rows):
    df = spark.createDataFrame(rows, "g string, o long").repartition(3)
    ours = {(r["g"], r["o"]): (r["pos"], r["n"]) for r in positions_in_groups(df, ["g"], [F.asc("o")], "pos", "n").collect()}
    w = Window.partitionBy("g")
    ref = df.select(
        "g", "o", (F.row_number().over(w.orderBy("o")) - 1).alias("pos"), F.count(F.lit(1)).over(w).alias("n")
    )
    assert ours == {(r["g"], r["o"]): (r["pos"], r["n"]) for r in ref.collect()}


def test_one_hot_group_is_spread_over_several_tasks(spark):
    df = spark.range(0, 20000).select(F.lit("hot").alias("g"), F.col("id").alias("o"))
    numbered = positions_in_groups(df, ["g"], [F.asc("o")], "pos", "n")
    tasks = numbered.select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
    assert numbered.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first() == (0, 19999, 20000)


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 300)), min_size=1, max_size=80, unique_by=lambda r: r[1]),
    width=st.integers(1, 50),
)
def test_bucketed_positions_match_row_number(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, o long").repartition(3)
    got = positions_by_integer_order(df, ["g"], "o", "pos", "n", width=width).collect()
    w = Window.partitionBy("g")
    ref = df.select("g", "o", (F.row_number().over(w.orderBy("o")) - 1).alias("pos"), F.count(F.lit(1)).over(w).alias("n"))
    assert {(r["g"], r["o"]): (r["pos"], r["n"]) for r in got} == {(r["g"], r["o"]): (r["pos"], r["n"]) for r in ref.collect()}


def test_bucketed_positions_spread_a_hot_group(spark):
    df = spark.range(0, 20000).select(F.lit("hot").alias("g"), F.col("id").alias("o"))
    numbered = positions_by_integer_order(df, ["g"], "o", "pos", "n", width=1000)
    assert numbered.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos"), F.min("n")).first() == (0, 19999, 20000, 20000)
    assert numbered.where(F.col("pos") != F.col("o")).count() == 0


def test_bucketed_running_max_matches(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (2, 3), (3, 9), (4, 1), (9, 2)], "id long, v long")
    got = sorted((r["id"], r["m"]) for r in running_max_by_integer_order(df, "id", "v", "m", width=2).collect())
    assert got == [(1, None), (2, 5), (2, 5), (3, 5), (4, 9), (9, 9)]
