"""Streaming jobs run to completion over a folder of exports: each processes
what has arrived (``availableNow``), keeps its progress in a checkpoint
below the shared folder, and returns the table it maintains."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketroad.session import run_dir
from marketroad.sources.tables import stream_path
from marketroad.streaming import jobs


def _paths(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or run_dir(spark, name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def jams_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or run_dir(spark, "jams-ingest")
    target = os.path.join(base, "jams_clean")
    jobs.ingest_jams(
        spark, stream_path(root, "jams"), target, os.path.join(base, "jams_quarantine"), os.path.join(base, "checkpoint")
    )
    return spark.read.parquet(target)


def stream_hourly_profile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "hourly-profile-stream", out_dir)
    jobs.hourly_profile_stream(spark, stream_path(root, "jams"), table, ck)
    return jobs.read_running_table(spark, table)


def stream_street_ranking(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "street-ranking-stream", out_dir)
    jobs.street_ranking_stream(spark, stream_path(root, "jams"), table, ck)
    return jobs.read_running_table(spark, table)


def stream_alert_pivot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "alert-pivot-stream", out_dir)
    jobs.alert_pivot_stream(spark, stream_path(root, "alerts"), table, ck)
    return jobs.read_running_table(spark, table)


def stream_alert_type_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "alert-type-stream", out_dir)
    jobs.alert_type_counts_stream(spark, stream_path(root, "alerts"), table, ck)
    return jobs.read_running_table(spark, table)


def stream_monthly_active_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "monthly-active-stream", out_dir)
    jobs.monthly_active_customers_stream(spark, stream_path(root, "order_headers"), table, ck)
    return jobs.read_running_table(spark, table)
