"""Streaming jobs resume from their checkpoint and end equal to the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from marketroad.operators import traffic
from marketroad.plans import streams
from marketroad.sources import read_table
from marketroad.streaming import jobs
from tests.sqlcheck import rows_of_spark


def _chunks(spark, root, name, folder, pieces):
    """Write table ``name`` as ``pieces`` Parquet files, returning their paths
    in a staging folder (moved into the source folder by the test)."""
    df = read_table(spark, root, name).repartition(pieces)
    staging = os.path.join(folder, "staging")
    df.write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _deliver(files, source, start, copies=False):
    os.makedirs(source, exist_ok=True)
    for i, path in enumerate(files):
        with open(path, "rb") as src, open(os.path.join(source, f"part-{start + i:04d}{'-again' if copies else ''}.parquet"), "wb") as dst:
            dst.write(src.read())


def test_ingest_survives_a_restart_and_redelivered_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    files = _chunks(spark, root, "jams", scratch, 4)
    source = os.path.join(scratch, "source")
    target, quarantine, ck = (os.path.join(scratch, n) for n in ("target", "quarantine", "ck"))
    _deliver(files[:2], source, 0)
    jobs.ingest_jams(spark, source, target, quarantine, ck, max_files_per_trigger=1)
    _deliver(files[2:], source, 2)
    _deliver(files[:1], source, 0, copies=True)
    jobs.ingest_jams(spark, source, target, quarantine, ck, max_files_per_trigger=1)
    stored = spark.read.parquet(target)
    jams = read_table(spark, root, "jams")
    expected = traffic.calendar_features(jams).dropDuplicates(["row_id"])
    assert stored.count() == stored.select("row_id").distinct().count() == expected.count()
    assert sorted(rows_of_spark(stored.select(*expected.columns))[1], key=str) == sorted(rows_of_spark(expected)[1], key=str)
    assert spark.read.parquet(quarantine).count() == traffic.quarantined_times(jams).dropDuplicates(["row_id"]).count()


def test_running_profile_after_restart_equals_the_batch_profile(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    files = _chunks(spark, root, "jams", scratch, 3)
    source, table, ck = (os.path.join(scratch, n) for n in ("source", "table", "ck"))
    _deliver(files[:1], source, 0)
    jobs.hourly_profile_stream(spark, source, table, ck, max_files_per_trigger=1)
    _deliver(files[1:], source, 1)
    jobs.hourly_profile_stream(spark, source, table, ck, max_files_per_trigger=1)
    batch = traffic.hourly_profile(traffic.calendar_features(read_table(spark, root, "jams")))
    got = {tuple(r[:3]): r[3:] for r in rows_of_spark(jobs.read_running_table(spark, table).select(*batch.columns))[1]}
    want = {tuple(r[:3]): r[3:] for r in rows_of_spark(batch)[1]}
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None and b is None) or abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_monthly_distinct_buyers_count_each_customer_once_across_restarts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    files = _chunks(spark, root, "order_headers", scratch, 3)
    source, table, ck = (os.path.join(scratch, n) for n in ("source", "table", "ck"))
    _deliver(files[:2], source, 0)
    jobs.monthly_active_customers_stream(spark, source, table, ck, max_files_per_trigger=1)
    _deliver(files[2:], source, 2)
    _deliver(files[:1], source, 0, copies=True)
    jobs.monthly_active_customers_stream(spark, source, table, ck, max_files_per_trigger=1)
    orders = read_table(spark, root, "order_headers").where("order_date IS NOT NULL")
    expected = orders.selectExpr("year(order_date) AS year", "month(order_date) AS month", "customer_id").groupBy(
        "year", "month"
    ).agg(F.count_distinct("customer_id"))
    want = {(r[0], r[1]): r[2] for r in expected.collect()}
    got = {(r["year"], r["month"]): r["customers"] for r in jobs.read_running_table(spark, table).collect()}
    assert got == want


def _restart_twice(spark, data_dir, scratch, table_name, start_job):
    root = os.path.join(data_dir, "odd")
    files = _chunks(spark, root, table_name, scratch, 3)
    source, table, ck = (os.path.join(scratch, n) for n in ("source", "table", "ck"))
    _deliver(files[:1], source, 0)
    start_job(spark, source, table, ck, max_files_per_trigger=1)
    _deliver(files[1:], source, 1)
    start_job(spark, source, table, ck, max_files_per_trigger=1)
    return root, jobs.read_running_table(spark, table)


def _same_rows(a, b):
    key = str
    ra, rb = sorted(rows_of_spark(a)[1], key=key), sorted(rows_of_spark(b)[1], key=key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            assert (u is None and v is None) or u == v or abs(u - v) <= 1e-6 * max(1.0, abs(v))


def test_running_alert_pivot_and_counts_after_restart(spark, data_dir, scratch):
    root, pivot = _restart_twice(spark, data_dir, os.path.join(scratch, "p"), "alerts", jobs.alert_pivot_stream)
    alerts = read_table(spark, root, "alerts")
    _same_rows(pivot.select(*traffic.alert_pivot(alerts).columns), traffic.alert_pivot(alerts))
    root, counts = _restart_twice(spark, data_dir, os.path.join(scratch, "c"), "alerts", jobs.alert_type_counts_stream)
    expected = traffic.alert_type_counts(alerts).where("scope = 'all'").select("type", "alerts")
    _same_rows(counts.select("type", "alerts"), expected)


def test_running_street_ranking_after_restart(spark, data_dir, scratch):
    root, ranking = _restart_twice(spark, data_dir, scratch, "jams", jobs.street_ranking_stream)
    expected = traffic.jam_street_ranking(read_table(spark, root, "jams"))
    _same_rows(ranking.select(*expected.columns), expected)


JOBS = [
    (streams.jams_stream_ingest, "jams"), (streams.stream_hourly_profile, "jams"), (streams.stream_street_ranking, "jams"),
    (streams.stream_alert_pivot, "alerts"), (streams.stream_alert_type_counts, "alerts"),
    (streams.stream_monthly_active_customers, "order_headers"),
]


@pytest.mark.parametrize("job,table", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_a_folder_of_part_files_streams_like_a_single_file(spark, data_dir, scratch, job, table):
    root = os.path.join(data_dir, "sf0.001")
    rows = read_table(spark, root, table)
    rows.repartition(4).write.parquet(os.path.join(scratch, f"{table}.parquet"))

    def result(folder):  # as text, so that NaN equals itself
        return sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in job(spark, folder).collect())

    assert result(scratch) == result(root) != []
