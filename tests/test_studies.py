"""Jobs that combine several stages, and comparisons of jams with alerts and with forecasts."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketroad.operators import traffic
from marketroad.plans import forecasting, segmentation
from marketroad.plans import traffic as traffic_jobs
from tests.builders import export_time, frame


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_alert_impact_compares_equal_weekdays_and_hours(spark):
    jams = [  # (day, hour, delay): 6, 13 and 20 March 2023 are Mondays
        (6, 8, 10.0), (13, 8, 20.0), (20, 8, 50.0), (20, 8, 70.0), (20, 9, 99.0), (14, 8, 1000.0), (13, 8, None), (13, 8, float("nan")),
    ]
    rows = [{"row_id": i, "time": export_time(d, h), "street": "A", "median_delay": v} for i, (d, h, v) in enumerate(jams)]
    alerts = [
        {"row_id": 1, "time": export_time(20, 8), "street": "A", "type": "JAM"},
        {"row_id": 2, "time": export_time(20, 8), "street": "A", "type": "JAM"},
        {"row_id": 3, "time": export_time(20, 9), "street": "A", "type": "JAM"},  # no such hour without an alert
        {"row_id": 4, "time": export_time(13, 8), "street": "A", "type": "MISC"},
        {"row_id": 5, "time": export_time(20, 8), "street": "B", "type": "MISC"},
        {"row_id": 6, "time": export_time(20, 8), "street": "A", "type": None},
    ]
    found = traffic.alert_delay_impact(traffic.calendar_features(frame(spark, "jams", rows)), frame(spark, "alerts", alerts))
    got = {r["type"]: (r["affected_rows"], r["mean_delay"], round(r["usual_delay"], 9)) for r in found.collect()}
    assert got == {"JAM": (2, 60.0, 15.0), "MISC": (1, 20.0, round(130 / 3, 9))}


def test_last_week_forecast_beats_the_street_mean_and_never_looks_ahead(spark, data_dir):
    rows = traffic_jobs.features(spark, os.path.join(data_dir, "sf0.01"))
    found = {(r["street"], r["time"]): r for r in traffic.last_week_forecast(rows).collect()}
    first = min(time for _, time in found)
    delays = defaultdict(list)
    for r in rows.where((F.col("time") < F.lit(first)) & F.col("street").isNotNull()).select("street", "median_delay").collect():
        if r["median_delay"] is not None and r["median_delay"] == r["median_delay"]:
            delays[r["street"]].append(r["median_delay"])
    assert len(found) == 168 * len(delays) and {street for street, _ in found} == set(delays)
    scored = [r for r in found.values() if r["actual"] is not None]
    ours = sum(abs(r["prediction"] - r["actual"]) for r in scored)
    assert ours < sum(abs(sum(delays[r["street"]]) / len(delays[r["street"]]) - r["actual"]) for r in scored)
    changed = rows.withColumn("median_delay", F.when(F.col("time") < F.lit(first), F.col("median_delay")).otherwise(F.lit(9e9)))
    for r in traffic.last_week_forecast(changed).collect():
        assert abs(r["prediction"] - found[r["street"], r["time"]]["prediction"]) < 1e-6


def test_the_customer_study_stores_its_tables_once(spark, root, scratch):
    found = segmentation.segmentation_study(spark, root, scratch)
    trends = segmentation.segment_category_trends(spark, root, segments_path=os.path.join(scratch, "segments"))
    suppliers = segmentation.supplier_recommendations(spark, root)
    expected = {("categories", *r) for r in trends.collect()}
    expected |= {("suppliers", r["category_name"], r["company_name"], r["total_quantity"], r["rank"]) for r in suppliers.collect()}
    assert {tuple(r) for r in found.collect()} == expected
    assert {"segments", "segments_csv", "segment_category_trends", "supplier_recommendations"} <= set(os.listdir(scratch))
    with pytest.raises(Exception, match="already exists"):
        segmentation.segmentation_study(spark, root, scratch)


def test_exchanging_the_years_of_a_migration_exchanges_its_columns(spark, root):
    there = {tuple(r) for r in segmentation.segment_migration(spark, root).collect()}
    back = {(r[0], r[3], r[4], r[1], r[2]) for r in segmentation.segment_migration(spark, root, 1998, 1997).collect()}
    assert there == back and len({r[0] for r in there}) == len(there)


def test_the_forecast_study_scores_every_series_of_the_busiest_streets(spark, root, scratch):
    rows = forecasting.traffic_forecast_study(spark, root, scratch).collect()
    prepared = traffic_jobs.load_prepared(spark, os.path.join(scratch, "prepared"))
    counts = {(r[0], r[1]): r[2] for r in prepared["validation"].groupBy("street", "weekday").count().collect()}
    assert {(r["street"], r["weekday"]): r["validation_rows"] for r in rows} == counts
    assert all((r["status"] == "ok") == (r["mape"] is not None) for r in rows) and any(r["status"] == "ok" for r in rows)
    assert all(len({(r["p"], r["d"], r["q"]) for r in rows if r["street"] == s}) == 1 for s, _ in counts)


def test_chosen_series_keep_their_held_out_hours(spark, root):
    every = forecasting.profile_split(spark, root).where("part = 'test'")
    pair = tuple(every.select("street", "weekday").orderBy("street", "weekday").first())
    rows = forecasting.chosen_series_forecast(spark, root, [pair, pair, ("no such street", 1)]).collect()
    assert len(rows) == every.where((F.col("street") == pair[0]) & (F.col("weekday") == pair[1])).count()
    assert all(r["prediction"] is None or r["lower"] <= r["prediction"] <= r["upper"] for r in rows)
