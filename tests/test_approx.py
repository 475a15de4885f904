"""Sketch-based queries stay within their stated error of exact answers."""

import bisect
import os

import pytest

from marketroad.plans import sales, segmentation, traffic


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_buyers_within_five_percent(spark, root):
    exact = {r["month"]: r["customers"] for r in sales.monthly_active_customers(spark, root).collect()}
    approx = {r["month"]: r["customers"] for r in sales.approx_monthly_active_customers(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for month, count in exact.items():
        assert abs(approx[month] - count) <= 0.05 * count


def _rank_ok(values, edge, fraction):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, edge), bisect.bisect_right(values, edge)
    # some position of the edge value lies within 0.01 n of fraction * n
    return edge in values and lo - 0.01 * n <= fraction * n <= hi + 0.01 * n


def test_quintile_edges_are_near_their_ranks(spark, root):
    fm = segmentation.rfm_frequency_monetary(spark, root).where("customer_id IS NOT NULL").collect()
    edges = sales.approx_rfm_quintile_edges(spark, root).collect()
    assert len(edges) == 8
    for row in edges:
        values = [float(r[row["measure"]]) for r in fm]
        assert _rank_ok(values, row["edge"], row["fraction"])


def test_street_delay_percentiles_are_near_their_ranks(spark, root):
    feats = traffic.features(spark, root).where("street IS NOT NULL AND median_delay IS NOT NULL AND NOT isnan(median_delay)")
    by_street = {}
    for r in feats.select("street", "median_delay").collect():
        by_street.setdefault(r["street"], []).append(r["median_delay"])
    rows = traffic.approx_street_delay_percentiles(spark, root).collect()
    assert {r["street"] for r in rows} == set(by_street)
    for r in rows:
        values = by_street[r["street"]]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9)
