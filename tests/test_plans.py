"""Physical plans keep filters at the scan, limits before shuffles, and Python
out of everything but the per-series fits."""

import os

import pytest

from marketroad.plans import forecasting, sales, segmentation, traffic


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_year_filter_reaches_the_parquet_scan(spark, root):
    text = plan(sales.monthly_active_customers(spark, root))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan(sales.discounted_lines(spark, root))
    schema = text[text.index("ReadSchema: struct<order_id") :].split("\n")[0]
    assert "quantity" not in schema


def test_per_group_limits_run_before_the_shuffle(spark, root):
    for df in (segmentation.rfm_recency(spark, root), sales.monthly_top_lines(spark, root)):
        text = plan(df)
        assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_k_is_distributed(spark, root):
    assert "TakeOrderedAndProject" in plan(sales.top_order_lines(spark, root))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "job",
    [
        sales.high_volume_customers,
        segmentation.customer_supplier_counts,
        traffic.hourly_profile,
        traffic.jams_with_alerts,
        traffic.alert_hotspots,
        traffic.table_profile,
        traffic.duplicate_jam_rows,
    ],
)
def test_reports_stay_in_the_jvm(spark, root, job):
    text = plan(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES)


def test_series_fits_run_in_pandas_after_a_fixed_repartition(spark, root):
    text = plan(forecasting.forecast_arma(spark, root))
    assert "MapInPandas" in text and "REPARTITION_BY_NUM" in text
