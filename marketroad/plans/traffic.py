"""Traffic profiling and preparation jobs over the folder ``root`` holding the
``jams``, ``irregularities`` and ``alerts`` exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketroad.functions.nulls import nan_to_null
from marketroad.operators import approx, splits, street_hours, traffic, validation
from marketroad.session import run_dir
from marketroad.sources import SCHEMAS, read_table, write_new_table
from marketroad.sources.csv_exports import parse_export
from marketroad.sources.sinks import latest_version, new_version

TRAFFIC_TABLES = ("jams", "irregularities", "alerts")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def features(spark: SparkSession, root: str) -> DataFrame:
    return traffic.calendar_features(_t(spark, root, "jams"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return traffic.table_profile({name: _t(spark, root, name) for name in TRAFFIC_TABLES})


def time_coverage(spark: SparkSession, root: str) -> DataFrame:
    return traffic.time_coverage({name: _t(spark, root, name) for name in ("jams", "alerts")})


def jam_street_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return traffic.jam_street_ranking(_t(spark, root, "jams"), k)


def irregularity_street_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return traffic.irregularity_street_ranking(_t(spark, root, "irregularities"), k)


def alert_type_counts(spark: SparkSession, root: str, street: str = traffic.BUSIEST_STREET) -> DataFrame:
    return traffic.alert_type_counts(_t(spark, root, "alerts"), street)


def alert_pivot(spark: SparkSession, root: str) -> DataFrame:
    return traffic.alert_pivot(_t(spark, root, "alerts"))


def alert_hotspots(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return traffic.alert_hotspots(traffic.alert_pivot(_t(spark, root, "alerts")), k=k)


def calendar_features(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Validated jam rows; rows with a NULL or invalid time are written, unchanged,
    to ``quarantine_path`` (default: a fresh folder below the shared folder)."""
    jams = _t(spark, root, "jams")
    quarantine_path = quarantine_path or os.path.join(run_dir(spark, "jams-quarantine"), "quarantine")
    write_new_table(traffic.quarantined_times(jams), quarantine_path)
    return traffic.calendar_features(jams)


def street_timeline(
    spark: SparkSession, root: str, street: str = traffic.BUSIEST_STREET, metric: str = "median_length", weekday: int = 5
) -> DataFrame:
    return traffic.street_timeline(features(spark, root), street, metric, weekday)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return traffic.hourly_profile(features(spark, root))


def exploration_hotspot_profiles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Hourly jam profiles of the streets that rank highest on irregular jams."""
    top = traffic.irregularity_street_ranking(_t(spark, root, "irregularities"), k)
    return traffic.rows_of_streets(traffic.hourly_profile(features(spark, root)), top)


def busiest_street_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    jams = _t(spark, root, "jams")
    return traffic.busiest_street_rows(traffic.calendar_features(jams), traffic.jam_street_ranking(jams, k))


def validation_split(spark: SparkSession, root: str) -> DataFrame:
    return splits.validation_split(features(spark, root))


def validation_split_disjoint(spark: SparkSession, root: str) -> DataFrame:
    return splits.validation_split(features(spark, root), overlap=False)


def training_profiles(spark: SparkSession, root: str) -> DataFrame:
    return splits.training_profiles(splits.validation_split(features(spark, root)))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return splits.train_test_split(training_profiles(spark, root))


def series_inventory(spark: SparkSession, root: str) -> DataFrame:
    split = splits.validation_split(features(spark, root))
    return splits.series_inventory(split, splits.training_profiles(split))


def missing_profile_hours(spark: SparkSession, root: str) -> DataFrame:
    return splits.missing_profile_hours(training_profiles(spark, root))


def weekly_street_delay(spark: SparkSession, root: str) -> DataFrame:
    return traffic.weekly_street_delay(features(spark, root))


def out_of_order_rows(spark: SparkSession, root: str) -> DataFrame:
    return validation.out_of_order_rows(features(spark, root))


def duplicate_jam_rows(spark: SparkSession, root: str) -> DataFrame:
    return validation.duplicate_rows(_t(spark, root, "jams"))


def jams_with_alerts(spark: SparkSession, root: str) -> DataFrame:
    return traffic.jams_with_alerts(features(spark, root), _t(spark, root, "alerts"))


def alert_delay_impact(spark: SparkSession, root: str) -> DataFrame:
    return traffic.alert_delay_impact(features(spark, root), _t(spark, root, "alerts"))


def last_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    return traffic.last_week_forecast(features(spark, root))


def congestion_episodes(spark: SparkSession, root: str, level: int = 4) -> DataFrame:
    return street_hours.congestion_episodes(features(spark, root), _t(spark, root, "alerts"), level)


def next_hour_delay_forecast(spark: SparkSession, root: str) -> DataFrame:
    return street_hours.next_hour_delay_forecast(features(spark, root), _t(spark, root, "alerts"))


def approx_street_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_street_delay_percentiles(features(spark, root))


def load_csv_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Load comma-separated exports into typed tables below ``out_dir`` and set malformed records aside.

    ``exports`` maps table names to the paths of their files. Each table gets a
    folder with the partitions ``kind=rows``, the typed table, and
    ``kind=malformed``, whose column ``malformed`` holds the original text. NaN
    loads as NULL. Returns the typed tables.
    """
    loaded = {}
    for name, path in exports.items():
        folder = os.path.join(out_dir, name)
        kind = F.when(F.col("malformed").isNull(), "rows").otherwise("malformed")
        measures = {f.name: nan_to_null(F.col(f.name)) for f in SCHEMAS[name] if f.dataType == DoubleType()}
        parsed = parse_export(spark, path, name).withColumns(measures)
        parsed.withColumn("kind", kind).write.partitionBy("kind").parquet(folder)
        stored = spark.read.schema(StructType([*SCHEMAS[name], StructField("kind", StringType())])).parquet(folder)
        loaded[name] = stored.where("kind = 'rows'").drop("kind")
    return loaded


# Folders of the prepared tables; train and validation are the two partitions of one split.
PREPARED_TABLES = {
    "export_profile": "export_profile",
    "quarantine": "quarantine",
    "streets": "streets",
    "train": "split/part=train",
    "validation": "split/part=validation",
    "profiles": "profiles",
}


def prepare(spark: SparkSession, root: str, out_dir: str, k: int = 10) -> dict[str, str]:
    """Prepare the forecasting inputs and write them under ``out_dir``.

    Reads the three exports with declared schemas, quarantines rows with a
    bad time, keeps the ``k`` streets with the longest average jams, splits
    each of their street-and-weekday series 80/20 in row order, and writes
    the train rows, validation rows (with weekday, hour and position) and
    the hourly training profiles, with a data profile of the three exports.

    Each run writes a new version folder ``out_dir/run-<time>-<id>``; readers
    (:func:`load_prepared`) take the newest complete one, so a rerun
    replaces the outputs seen by later stages without deleting anything.
    Returns the paths written.
    """
    version = new_version(out_dir)
    paths = {name: os.path.join(version, folder) for name, folder in PREPARED_TABLES.items()}
    exports = {name: read_table(spark, root, name) for name in TRAFFIC_TABLES}
    jams = exports["jams"]
    write_new_table(traffic.table_profile(exports), paths["export_profile"])
    write_new_table(traffic.quarantined_times(jams), paths["quarantine"])
    write_new_table(traffic.jam_street_ranking(jams, k), paths["streets"])
    busiest = traffic.rows_of_streets(traffic.calendar_features(jams), spark.read.parquet(paths["streets"]))
    split_path = os.path.join(version, "split")
    splits.validation_split(busiest).write.mode("errorifexists").partitionBy("part").parquet(split_path)
    write_new_table(splits.training_profiles(spark.read.parquet(split_path)), paths["profiles"])
    return paths


def latest_prepared(spark: SparkSession, out_dir: str) -> str:
    """The newest complete version folder written by :func:`prepare`."""
    return latest_version(spark, out_dir, "profiles")


def load_prepared(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the newest run of :func:`prepare`, for the forecasting stage."""
    version = latest_prepared(spark, out_dir)
    return {name: spark.read.parquet(os.path.join(version, folder)) for name, folder in PREPARED_TABLES.items()}


def traffic_preparation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run :func:`prepare` and return the stored training profiles."""
    paths = prepare(spark, root, out_dir or run_dir(spark, "traffic-preparation"))
    return spark.read.parquet(paths["profiles"])
