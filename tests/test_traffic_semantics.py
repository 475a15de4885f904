"""Hand-made cases for traffic profiling, splits and forecasting jobs."""

import math

from pyspark.sql import functions as F

from marketroad.functions.metrics import EPSILON, ape
from marketroad.functions.times import parse_strict_time
from marketroad.operators import forecasting as fc
from marketroad.operators import splits, traffic
from tests.builders import export_time, frame


def jam(row_id, street, day, hour, delay=100.0, length=1000.0, speed=30.0):
    return {
        "row_id": row_id,
        "time": export_time(day, hour),
        "city": "Kota",
        "street": street,
        "median_length": length,
        "median_speed_kmh": speed,
        "median_delay": delay,
    }


def test_strict_time_validation_quarantines_other_shapes(spark):
    rows = [jam(1, "A", 6, 7), jam(2, "A", 6, 8)]
    rows[1]["time"] = "2023-03-06T08:00:00"
    bad_date = jam(3, "A", 6, 9)
    bad_date["time"] = "2023-02-30 09:00:00.000"
    missing = jam(4, "A", 6, 10)
    missing["time"] = None
    jams = frame(spark, "jams", rows + [bad_date, missing])
    ok = traffic.calendar_features(jams).collect()
    assert [(r["row_id"], r["weekday"], r["hour"]) for r in ok] == [(1, 0, 7)]
    assert sorted(r["row_id"] for r in traffic.quarantined_times(jams).collect()) == [2, 3, 4]


def test_profiles_skip_nan_and_null_streets_and_pivot_keeps_missing_types_null(spark):
    rows = [jam(1, "A", 6, 7, speed=float("nan")), jam(2, "A", 6, 7, speed=40.0), jam(3, None, 6, 7)]
    profile = traffic.hourly_profile(traffic.calendar_features(frame(spark, "jams", rows))).collect()
    assert [(r["street"], r["median_speed_kmh"]) for r in profile] == [("A", 40.0)]
    alerts = frame(
        spark,
        "alerts",
        [
            {"row_id": 1, "street": "A", "type": "JAM", "total_records": None},
            {"row_id": 2, "street": None, "type": "ACCIDENT", "total_records": 3},
        ],
    )
    pivot = traffic.alert_pivot(alerts).collect()
    assert len(pivot) == 1 and pivot[0]["jam"] == 0 and pivot[0]["accident"] is None


def test_hotspots_pad_short_lists_with_streets_lacking_the_type(spark):
    alerts = frame(
        spark,
        "alerts",
        [
            {"row_id": 1, "street": "A", "type": "ACCIDENT", "total_records": 5},
            {"row_id": 2, "street": "B", "type": "JAM", "total_records": 1},
        ],
    )
    rows = traffic.alert_hotspots(traffic.alert_pivot(alerts), types=("ACCIDENT",)).collect()
    assert [(r["rank"], r["street"], r["total_records"]) for r in rows] == [(1, "A", 5), (2, "B", None)]


def test_split_shares_the_row_at_the_cut(spark):
    ten = [jam(i, "A", 6, i) for i in range(10)]
    one = [jam(100, "B", 6, 3)]
    split = splits.validation_split(traffic.calendar_features(frame(spark, "jams", ten + one))).collect()
    a_train = sorted(r["pos"] for r in split if r["street"] == "A" and r["part"] == "train")
    a_val = sorted(r["pos"] for r in split if r["street"] == "A" and r["part"] == "validation")
    assert a_train == list(range(9)) and a_val == [8, 9]
    assert sorted(r["part"] for r in split if r["street"] == "B") == ["train", "validation"]
    disjoint = splits.validation_split(traffic.calendar_features(frame(spark, "jams", ten + one)), overlap=False).collect()
    assert len(disjoint) == 11
    assert [r["part"] for r in disjoint if r["street"] == "B"] == ["validation"]


def test_split_follows_row_order_not_arrival_order(spark):
    rows = [jam(i, "A", 6, i % 24) for i in range(30)]
    a = splits.validation_split(traffic.calendar_features(frame(spark, "jams", rows)))
    b = splits.validation_split(traffic.calendar_features(frame(spark, "jams", rows[::-1]).repartition(5)))
    def key(r):
        return (r["pos"], r["part"], r["row_id"])

    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


def test_profile_split_of_24_10_and_1_points(spark):
    profiles = spark.createDataFrame(
        [(s, 0, h, float(h)) for s, n in (("A", 24), ("B", 10), ("C", 1)) for h in range(n)],
        "street string, weekday int, hour int, median_delay double",
    )
    parts = splits.train_test_split(profiles).groupBy("street", "part").count().collect()
    got = {(r["street"], r["part"]): r["count"] for r in parts}
    assert got == {("A", "train"): 21, ("A", "test"): 3, ("B", "train"): 9, ("B", "test"): 1, ("C", "test"): 1}


def test_missing_hours_are_not_filled_and_positions_ignore_them(spark):
    rows = [jam(i, "A", 6, h) for i, h in enumerate([7, 9, 17])]
    profile = splits.training_profiles(splits.validation_split(traffic.calendar_features(frame(spark, "jams", rows))))
    tt = splits.train_test_split(profile).collect()
    assert sorted((r["pos"], r["hour"]) for r in tt) == [(0, 7), (1, 9), (2, 17)]
    missing = splits.missing_profile_hours(profile).count()
    assert missing == 21


def _profile_split(spark, values, weekday=0, street="A"):
    rows = [(street, weekday, i, i, float(v), "train") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "street string, weekday int, pos long, hour int, median_delay double, part string")


def test_closed_form_forecasts_through_the_grouped_job(spark):
    train = _profile_split(spark, [2, 4, 6, 8])
    test = spark.createDataFrame([("A", 0, 4, 4, 10.0, "test"), ("A", 0, 5, 5, 12.0, "test")], train.schema)
    split = train.unionByName(test)
    specs = [("RW", (0, 1, 0), False), ("MEAN", (0, 0, 0), True), ("TREND", (0, 2, 0), False)]
    got = {(r["model"], r["step"]): r["prediction"] for r in fc.forecast_profiles(split, specs).collect()}
    assert math.isclose(got[("RW", 1)], 8) and math.isclose(got[("RW", 2)], 8)
    assert math.isclose(got[("MEAN", 1)], 5)
    assert math.isclose(got[("TREND", 1)], 10) and math.isclose(got[("TREND", 2)], 12)


def test_mape_term_and_zero_actual(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0)], "a double, p double")
    assert math.isclose(df.agg(F.avg(ape(F.col("a"), F.col("p")))).first()[0], 0.1)
    zero = spark.createDataFrame([(0.0, 1.0)], "a double, p double").select(ape(F.col("a"), F.col("p"))).first()[0]
    assert math.isfinite(zero) and math.isclose(zero, 1.0 / EPSILON)


def test_backtest_ignores_sunday_and_skips_series_too_short_to_fit(spark):
    parts = []
    for weekday in range(7):
        n = 1 if weekday == 0 else 20
        values = [100.0 + 10 * ((h * 7) % 5) for h in range(n)]
        parts.append(_profile_split(spark, values, weekday))
    profiles = parts[0]
    for p in parts[1:]:
        profiles = profiles.unionByName(p)
    split = splits.train_test_split(profiles.select("street", "weekday", "hour", "median_delay"))
    row = fc.backtest_order(split, (0, 0, 0)).first()
    assert row["n_fitted"] == 5


def test_persistence_mape_equals_the_random_walk_fit(spark):
    values = [120.0, 80.0, 95.0, 130.0, 110.0, 90.0, 105.0, 100.0, 140.0, 60.0]
    profiles = spark.createDataFrame([("A", 2, h, v) for h, v in enumerate(values)], "street string, weekday int, hour int, median_delay double")
    split = splits.train_test_split(profiles)
    baseline = fc.persistence_mape(split).first()["mape"]
    walk = fc.series_mape(fc.forecast_profiles(split, [("RW", (0, 1, 0), False)])).first()["mape"]
    assert math.isclose(baseline, walk) and math.isclose(baseline, abs(60 - 140) / 60)


def test_interval_coverage_of_the_random_walk_matches_a_direct_computation(spark):
    from statistics import NormalDist

    values = [120.0, 80.0, 95.0, 130.0, 110.0, 90.0, 105.0, 100.0, 140.0, 60.0, 150.0, 70.0]
    profiles = spark.createDataFrame([("A", 1, h, v) for h, v in enumerate(values)], "street string, weekday int, hour int, median_delay double")
    split = splits.train_test_split(profiles)
    row = fc.interval_coverage(split, [("RW", (0, 1, 0), False)]).first()
    train, test = values[:10], values[10:]
    diffs = [b - a for a, b in zip(train, train[1:])]
    sigma2 = sum(d * d for d in diffs) / len(diffs)
    z = NormalDist().inv_cdf(0.95)
    half = [z * math.sqrt((h + 1) * sigma2) for h in range(len(test))]
    inside = [abs(a - train[-1]) <= w for a, w in zip(test, half)]
    assert row["points"] == 2
    assert math.isclose(row["coverage"], sum(inside) / 2)
    assert math.isclose(row["mean_width"], sum(2 * w for w in half) / 2)


def test_only_real_times_in_the_export_form_are_valid(spark):
    good = ["2023-03-06 10:59:59.000", "2024-02-29 00:00:00.000"]
    bad = ["2023-03-06 10:59:60.000", "2023-03-06 10:00:00.000\n", "2023-02-30 10:00:00.000", "2023-03-06 24:00:00.000", "2023-03-06T10:00:00", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "time string").select("time", parse_strict_time(F.col("time")).alias("t"))
    assert {r["time"] for r in rows.where("t is not null").collect()} == set(good)
