"""Every job with a plain-SQL statement of its result returns the same rows as
DuckDB running that SQL over the same tables. The odd copy of the tables
carries NULLs, NaNs, repeated rows and repeated keys."""

import os

import pytest

from marketroad.operators import sales_sql, segmentation_sql, traffic_sql
from marketroad.plans import forecasting, sales, segmentation, streams, traffic
from tests.sqlcheck import diff, duck

CASES = [
    (sales.monthly_active_customers, sales_sql.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (sales.employees_by_title, sales_sql.EMPLOYEES_BY_TITLE_SQL),
    (sales.top_order_lines, sales_sql.TOP_ORDER_LINES_SQL),
    (sales.product_buyers, sales_sql.PRODUCT_BUYERS_SQL),
    (sales.order_value_bands, sales_sql.ORDER_VALUE_BANDS_SQL),
    (sales.high_volume_customers, sales_sql.HIGH_VOLUME_CUSTOMERS_SQL),
    (sales.monthly_top_lines, sales_sql.MONTHLY_TOP_LINES_SQL),
    (sales.discounted_lines, sales_sql.DISCOUNTED_LINES_SQL),
    (sales.order_invoices, sales_sql.ORDER_INVOICES_SQL),
    (sales.customer_invoice_lookup, sales_sql.CUSTOMER_INVOICE_LOOKUP_SQL),
    (sales.category_monthly_revenue, sales_sql.CATEGORY_MONTHLY_REVENUE_SQL),
    (sales.sales_mart_load, sales_sql.SALES_MART_SQL),
    (sales.products_bought_together, sales_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (segmentation.rfm_frequency_monetary, segmentation_sql.RFM_FREQUENCY_MONETARY_SQL),
    (segmentation.rfm_segments_conventional, segmentation_sql.RFM_SEGMENTS_CONVENTIONAL_SQL),
    (sales.orphan_order_lines, traffic_sql.ORPHAN_ORDER_LINES_SQL),
    (sales.orphan_order_customers, traffic_sql.ORPHAN_ORDER_CUSTOMERS_SQL),
    (traffic.table_profile, traffic_sql.TABLE_PROFILE_SQL),
    (traffic.time_coverage, traffic_sql.TIME_COVERAGE_SQL),
    (traffic.jam_street_ranking, traffic_sql.JAM_STREET_RANKING_SQL),
    (traffic.irregularity_street_ranking, traffic_sql.IRREGULARITY_STREET_RANKING_SQL),
    (traffic.alert_type_counts, traffic_sql.ALERT_TYPE_COUNTS_SQL),
    (traffic.alert_pivot, traffic_sql.ALERT_PIVOT_SQL),
    (traffic.alert_hotspots, traffic_sql.ALERT_HOTSPOTS_SQL),
    (traffic.calendar_features, traffic_sql.CALENDAR_FEATURES_SQL),
    (traffic.street_timeline, traffic_sql.STREET_TIMELINE_SQL),
    (traffic.hourly_profile, traffic_sql.HOURLY_PROFILE_SQL),
    (traffic.exploration_hotspot_profiles, traffic_sql.EXPLORATION_HOTSPOT_PROFILES_SQL),
    (traffic.traffic_preparation, traffic_sql.TRAFFIC_PREPARATION_SQL),
    (traffic.busiest_street_rows, traffic_sql.BUSIEST_STREET_ROWS_SQL),
    (traffic.validation_split, traffic_sql.VALIDATION_SPLIT_SQL),
    (traffic.validation_split_disjoint, traffic_sql.VALIDATION_SPLIT_DISJOINT_SQL),
    (traffic.training_profiles, traffic_sql.TRAINING_PROFILES_SQL),
    (traffic.train_test_split, traffic_sql.TRAIN_TEST_SPLIT_SQL),
    (traffic.series_inventory, traffic_sql.SERIES_INVENTORY_SQL),
    (traffic.missing_profile_hours, traffic_sql.MISSING_PROFILE_HOURS_SQL),
    (traffic.out_of_order_rows, traffic_sql.OUT_OF_ORDER_ROWS_SQL),
    (traffic.duplicate_jam_rows, traffic_sql.DUPLICATE_JAM_ROWS_SQL),
    (traffic.jams_with_alerts, traffic_sql.JAMS_WITH_ALERTS_SQL),
    (traffic.weekly_street_delay, traffic_sql.WEEKLY_STREET_DELAY_SQL),
    (traffic.congestion_episodes, traffic_sql.CONGESTION_EPISODES_SQL),
    (forecasting.forecast_mape, traffic_sql.FORECAST_MAPE_SQL),
    (forecasting.persistence_baseline_mape, traffic_sql.PERSISTENCE_BASELINE_MAPE_SQL),
    (streams.jams_stream_ingest, traffic_sql.JAMS_STREAM_INGEST_SQL),
    (streams.stream_hourly_profile, traffic_sql.HOURLY_PROFILE_SQL),
    (streams.stream_street_ranking, traffic_sql.JAM_STREET_RANKING_SQL),
    (streams.stream_alert_pivot, traffic_sql.ALERT_PIVOT_SQL),
    (streams.stream_alert_type_counts, traffic_sql.STREAM_ALERT_TYPE_COUNTS_SQL),
    (streams.stream_monthly_active_customers, sales_sql.STREAM_MONTHLY_ACTIVE_CUSTOMERS_SQL),
]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def odd_sql(odd):
    return duck(odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, odd_sql, job, sql):
    assert diff(job(spark, odd), odd_sql, sql) is None


@pytest.mark.parametrize(
    "job,sql",
    [
        (traffic.validation_split, traffic_sql.VALIDATION_SPLIT_SQL),
        (sales.monthly_top_lines, sales_sql.MONTHLY_TOP_LINES_SQL),
        (sales.products_bought_together, sales_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ],
    ids=["validation_split", "monthly_top_lines", "products_bought_together"],
)
def test_job_matches_sql_on_smallest_tables(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.001")
    assert diff(job(spark, root), duck(root), sql) is None
