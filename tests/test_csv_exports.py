"""Comma-separated exports: quotes, line breaks, blocks and malformed records. The lines are made up for these tests."""

import csv
import io
import os
import random

import pytest

from marketroad.plans.traffic import load_csv_exports
from marketroad.sources import SCHEMAS
from marketroad.sources.csv_exports import parse_export, read_traffic_csv
from tests.sqlcheck import rows_of_spark

COLUMNS = [f.name for f in SCHEMAS["jams"].fields]
HEADER = ",".join(COLUMNS)


def jam(row_id, street="s", end_node="e", level="3", length="1.5", speed="2", delay="0.1", records="4"):
    return [str(row_id), "2023-03-06 00:00:00.000", "c", street, end_node, level, length, speed, delay, records]


def text_of(rows, end="\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


def write(folder, text, name="part.csv"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return folder


def runs_python(df):
    """Whether any rows go to Python in the plan that adaptive execution ended with."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString().splitlines()
    return any("MapInPandas" in line and "EmptyRelation" not in below for line, below in zip(plan, plan[1:]))


@pytest.fixture()
def small_blocks(spark):
    """Blocks of 61 bytes, so that records cross them."""
    settings = {"spark.sql.files.maxPartitionBytes": "61", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_values_are_kept_and_odd_records_set_aside(spark, scratch):
    streets = ["", " two  blanks ", 'say "hi", twice', "a\nb\r\nc", "Jalan é, 漢字", "NaN", "\\", '"', "NULL"]
    good = [jam(i, street) for i, street in enumerate(streets)]
    good += [jam(20, length="NaN", speed="", delay="1e-05", records="+7"), jam(20, length="NaN", speed="", delay="1e-05", records="+7")]
    bad = [["30", "cut"], jam(31) + ["more"], jam(32, level="x"), jam(33, level="1.5"), jam(34, speed="1d"), jam(35, records="9" * 30), [""]]
    path = write(scratch + "/in", HEADER + "\n" + text_of(good + bad))
    found = parse_export(spark, path, "jams").collect()
    rows = {(r.row_id, r.street) for r in found if r.malformed is None}
    assert rows == {(i, street or None) for i, street in enumerate(streets)} | {(20, "s")}
    twice = [r for r in found if r.row_id == 20]
    assert [(str(r.median_length), r.median_speed_kmh, r.median_delay, r.total_records) for r in twice] == [("nan", None, 1e-05, 7)] * 2
    aside = [r for r in found if r.malformed is not None]
    assert sorted(r.malformed for r in aside) == sorted(text_of([row])[:-1] for row in bad)
    assert all(r[column] is None for r in aside for column in COLUMNS)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_that_cross_blocks(spark, scratch, small_blocks, end):
    rng = random.Random(1)
    pieces = ["x" * 70, "\n", ",", '"', " ", "line\nbreak\n", "é"]
    rows = [jam(i, "".join(rng.choices(pieces, k=rng.randint(1, 9))) + ".") for i in range(60)]
    path = write(scratch + "/in", HEADER + end + text_of(rows, end))
    write(path, HEADER + end + text_of([jam(100, "a\nb")], end)[: -len(end)], "other.csv")  # no line end at the end
    jams = parse_export(spark, path, "jams")
    assert spark.read.text(path).rdd.getNumPartitions() > 50
    found = jams.collect()
    assert [r.malformed for r in found if r.malformed is not None] == []
    assert {r.row_id: r.street for r in found} == {int(row[0]): row[3] for row in rows} | {100: "a\nb"}
    assert len(found) == len(rows) + 1


def test_a_quote_that_stays_open_is_set_aside(spark, scratch, small_blocks):
    path = write(scratch + "/in", HEADER + "\n" + text_of([jam(1)]) + '2,"open,c,s\n' + text_of([jam(i) for i in range(3, 9)]))
    found = parse_export(spark, path, "jams").collect()
    assert [r.row_id for r in found if r.malformed is None] == [1]
    (aside,) = [r.malformed for r in found if r.malformed is not None]
    assert aside.startswith('2,"open') and "\n8," in aside


def test_index_column_without_a_name_and_empty_files(spark, scratch):
    path = write(scratch + "/in", ",".join(["", *COLUMNS[1:]]) + "\n" + text_of([jam(1)]))
    write(path, HEADER + "\n", "only_header.csv")
    write(path, "", "empty.csv")
    assert [r.row_id for r in read_traffic_csv(spark, path, "jams").collect()] == [1]


def test_loading_writes_typed_tables_and_the_malformed_text(spark, data_dir, scratch):
    tables = {name: spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, "odd", f"{name}.parquet")) for name in ("jams", "alerts")}
    paths = {}
    for name, table in tables.items():
        paths[name] = f"{scratch}/text/{name}"
        table.write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false"
        ).csv(paths[name])
    write(paths["jams"], HEADER + "\n7,cut\n", "broken.csv")
    loaded = load_csv_exports(spark, paths, scratch + "/tables")
    for name, table in tables.items():
        assert loaded[name].schema == SCHEMAS[name]
        blank_as_null = table.replace("", None).replace(float("nan"), None)
        assert sorted(rows_of_spark(loaded[name])[1], key=str) == sorted(rows_of_spark(blank_as_null)[1], key=str)
    aside = spark.read.parquet(scratch + "/tables/jams/kind=malformed")
    assert [r.malformed for r in aside.collect()] == ["7,cut"]


def test_files_without_line_breaks_in_text_need_no_python(spark, scratch):
    path = write(scratch + "/in", HEADER + "\n" + text_of([jam(i, 'a, "b"') for i in range(9)]))
    jams = parse_export(spark, path, "jams")
    assert not runs_python(jams)
    assert {(r.row_id, r.street) for r in jams.collect()} == {(i, 'a, "b"') for i in range(9)}
    write(path, HEADER + "\n" + text_of([jam(10, "a\nb")]), "other.csv")
    assert runs_python(parse_export(spark, path, "jams"))
