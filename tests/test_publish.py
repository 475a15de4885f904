"""Jobs that publish tables write what they return and respect existing outputs."""

import os

import pytest

from marketroad.plans import sales, segmentation, traffic


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_segments_are_stored_and_exported_and_never_overwritten(spark, root, scratch):
    stored = segmentation.rfm_segmentation_publish(spark, root, out_dir=scratch)
    exported = spark.read.option("header", "true").option("nullValue", "NULL").csv(os.path.join(scratch, "segments_csv"))
    assert exported.columns == ["customer_id", "rfm_class", "rfm_category"]
    assert sorted(map(tuple, exported.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)
    text = "".join(open(os.path.join(scratch, "segments_csv", f)).read() for f in os.listdir(os.path.join(scratch, "segments_csv")) if f.endswith(".csv"))
    assert "NULL" in text
    with pytest.raises(Exception):
        segmentation.rfm_segmentation_publish(spark, root, out_dir=scratch)


def test_preparation_rerun_replaces_its_outputs(spark, root, scratch):
    first = traffic.prepare(spark, root, scratch)
    second = traffic.prepare(spark, root, scratch)
    assert traffic.latest_prepared(spark, scratch) == os.path.dirname(second["profiles"]) != os.path.dirname(first["profiles"])
    loaded = traffic.load_prepared(spark, scratch)
    counts = {k: df.count() for k, df in loaded.items()}
    assert counts == {k: spark.read.parquet(p).count() for k, p in first.items()} and counts["profiles"] > 0
    assert {"weekday", "hour", "pos"} <= set(loaded["train"].columns)
    assert {r["table_name"] for r in loaded["export_profile"].collect()} == {"jams", "irregularities", "alerts"}


def test_sales_batch_writes_every_report(spark, root, scratch):
    summary = sales.sales_report_batch(spark, root, out_dir=scratch).collect()
    assert {r["report"] for r in summary} == set(sales.SALES_REPORTS)
    assert all(os.path.isdir(r["path"]) for r in summary)


def test_views_are_published(spark, root):
    sales.discounted_lines(spark, root)
    sales.order_invoices(spark, root)
    assert spark.table(sales.DISCOUNTED_LINES_VIEW).count() > 0
    assert spark.table(sales.ORDER_INVOICES_VIEW).count() > 0


def test_segments_can_be_registered_as_a_catalog_table(spark, root, scratch):
    from marketroad.plans.segmentation import publish_segments, rfm_segments

    name = "rfm_segments_" + os.path.basename(scratch).replace("-", "_")
    publish_segments(rfm_segments(spark, root), os.path.join(scratch, "t"), os.path.join(scratch, "csv"), table_name=name)
    assert spark.table(name).count() == spark.read.parquet(os.path.join(scratch, "t")).count() > 0
    with pytest.raises(Exception):
        publish_segments(rfm_segments(spark, root), os.path.join(scratch, "t2"), os.path.join(scratch, "csv2"), table_name=name)
