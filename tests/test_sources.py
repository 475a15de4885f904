"""Readers: declared schemas, CSV exports with a leading index column, previews."""

import os

from marketroad.operators import traffic
from marketroad.plans import traffic as traffic_jobs
from marketroad.sources import read_table, read_traffic_csv
from marketroad.sources.tables import SCHEMAS
from tests.sqlcheck import rows_of_spark


def test_declared_schemas_match_the_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name, schema in SCHEMAS.items():
        assert read_table(spark, root, name).schema == schema


def test_csv_export_round_trip(spark, data_dir, scratch):
    jams = read_table(spark, os.path.join(data_dir, "odd"), "jams")
    path = os.path.join(scratch, "jams_csv")
    jams.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(path)
    back = read_traffic_csv(spark, path, "jams")
    assert back.schema == jams.schema
    key = str
    assert sorted(rows_of_spark(back)[1], key=key) == sorted(rows_of_spark(jams)[1], key=key)


def test_preview_and_series_choice(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    jams = read_table(spark, root, "jams")
    assert [r["row_id"] for r in traffic.table_preview(jams).collect()] == [r["row_id"] for r in jams.orderBy("row_id").limit(3).collect()]
    features = traffic.calendar_features(jams)
    street = features.where("street IS NOT NULL").first()["street"]
    chosen = traffic.select_series(features, pairs=[(street, 0), (street, 5)])
    assert {(r["street"], r["weekday"]) for r in chosen.select("street", "weekday").distinct().collect()} <= {(street, 0), (street, 5)}
    assert traffic.select_series(features, streets=[street]).count() == features.where(features.street == street).count()


def test_prepared_tables_load_back(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    paths = traffic_jobs.prepare(spark, root, scratch)
    loaded = traffic_jobs.load_prepared(spark, scratch)
    assert set(loaded) == set(paths)
    assert loaded["profiles"].count() == spark.read.parquet(paths["profiles"]).count() > 0
