"""Traffic profiling: data profiles, street rankings, alert summaries, calendar
features and weekday-by-hour profiles of the hourly jam exports.

Exports carry ``time`` as text; :func:`calendar_features` is the single place
where it is validated and parsed. Measures are means that skip both NULL
and NaN, and streets are compared exactly (a trailing blank is another street).
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketroad.functions.joins import salted_join
from marketroad.functions.nulls import is_missing, nan_to_null
from marketroad.functions.times import hour, parse_strict_time, weekday

JAM_MEASURES = ("median_length", "median_speed_kmh", "median_delay")
IRREGULARITY_MEASURES = ("median_length", "median_speed", "median_delay_seconds", "median_regular_speed")
# Alert types of the export, each with the pivot column it is summed into.
ALERT_TYPES = (
    ("JAM", "jam"),
    ("HAZARD", "hazard"),
    ("WEATHERHAZARD", "weatherhazard"),
    ("ACCIDENT", "accident"),
    ("ROAD_CLOSED", "road_closed"),
    ("MISC", "misc"),
)
HOTSPOT_TYPES = ("ACCIDENT", "ROAD_CLOSED", "WEATHERHAZARD")
BUSIEST_STREET = "Tol Lingkar Cakrawala"
SERIES_KEYS = ("street", "weekday")


# ---------------------------------------------------------------- profiles


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, data_type, rows, present, missing)`` per column.

    One aggregate pass per table: ``missing`` counts NULLs, plus NaNs in
    floating columns; ``present + missing = rows``.
    """
    parts = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        floating = {f.name for f in fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *(
                F.count_if(is_missing(F.col(f.name), f.name in floating)).alias(f"m{i}")
                for i, f in enumerate(fields)
            ),
        )
        stacked = counts.select(
            "_rows",
            F.explode(
                F.array(
                    *(
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"m{i}").alias("missing"),
                        )
                        for i, f in enumerate(fields)
                    )
                )
            ).alias("c"),
        )
        parts.append(
            stacked.select(
                F.lit(table_name).alias("table_name"),
                "c.column_name",
                "c.data_type",
                F.col("_rows").alias("rows"),
                (F.col("_rows") - F.col("c.missing")).alias("present"),
                F.col("c.missing").alias("missing"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def table_preview(df: DataFrame, n: int = 3, order: str = "row_id") -> DataFrame:
    """The first ``n`` rows by the export's running index (a distributed top-k,
    so the preview is the same however the table is split)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def time_coverage(tables: dict[str, DataFrame], time: str = "time") -> DataFrame:
    """First and last valid observation time per table, whatever the file order."""
    parts = [
        df.select(parse_strict_time(F.col(time)).alias("_t"))
        .agg(F.min("_t").alias("first_time"), F.max("_t").alias("last_time"))
        .select(F.lit(name).alias("table_name"), "first_time", "last_time")
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# ---------------------------------------------------------------- rankings


def street_means(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per non-null street, the mean of each measure skipping NULL and NaN."""
    return df.where(F.col("street").isNotNull()).groupBy("street").agg(
        *(F.avg(nan_to_null(F.col(m))).alias(m) for m in measures)
    )


def rank_streets(means: DataFrame, by: str = "median_length", k: int = 10) -> DataFrame:
    """The ``k`` rows of per-street ``means`` with the largest ``by`` (NULL last,
    ties by street) and their 1-based ``rank``.

    The top ``k`` is a distributed top-k; only those ``k`` rows are numbered.
    """
    order = [F.col(by).desc_nulls_last(), F.col("street").asc()]
    top = means.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def street_ranking(df: DataFrame, measures: Sequence[str], by: str = "median_length", k: int = 10) -> DataFrame:
    """The ``k`` streets with the largest mean ``by``, with all measure means and a rank."""
    return rank_streets(street_means(df, measures), by, k)


def jam_street_ranking(jams: DataFrame, k: int = 10) -> DataFrame:
    return street_ranking(jams, JAM_MEASURES, "median_length", k)


def irregularity_street_ranking(irregularities: DataFrame, k: int = 10) -> DataFrame:
    return street_ranking(irregularities, IRREGULARITY_MEASURES, "median_length", k)


# ---------------------------------------------------------------- alerts


def alert_type_counts(alerts: DataFrame, street: str = BUSIEST_STREET) -> DataFrame:
    """Alert rows per type, for all streets (``scope='all'``) and for one street
    (``scope='street'``), in one scan and one shuffle. Rows are counted, not
    weighted by merged reports."""
    per_type = alerts.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("all"), F.count_if(F.col("street") == F.lit(street)).alias("street")
    )
    return (
        per_type.select("type", F.explode(F.array(*(F.struct(F.lit(s).alias("scope"), F.col(s).alias("alerts")) for s in ("all", "street")))).alias("c"))
        .select("c.scope", "type", "c.alerts")
        .where(F.col("alerts") > 0)
    )


def alert_type_columns(types: Sequence[tuple[str, str]] = ALERT_TYPES) -> list:
    """Per type, the sum of merged reports (NULL counted as 0) over the rows of
    that type; NULL when the group has no row of the type."""
    records = F.coalesce(F.col("total_records"), F.lit(0)).cast("long")
    return [F.sum(F.when(F.col("type") == F.lit(t), records)).alias(name) for t, name in types]


def alert_pivot(alerts: DataFrame, types: Sequence[tuple[str, str]] = ALERT_TYPES) -> DataFrame:
    """Street-by-type totals of merged alert reports, one row per street with at
    least one alert of a listed type."""
    listed = [t for t, _ in types]
    return (
        alerts.where(F.col("street").isNotNull() & F.col("type").isin(listed))
        .groupBy("street")
        .agg(*alert_type_columns(types))
    )


def alert_hotspots(pivot: DataFrame, types: Sequence[str] = HOTSPOT_TYPES, k: int = 10) -> DataFrame:
    """Per alert type, the ``k`` streets with the most merged reports; streets
    without that type sort last and pad a short list."""
    column = dict(ALERT_TYPES)
    stacked = pivot.select(
        "street",
        F.explode(F.array(*(F.struct(F.lit(t).alias("type"), F.col(column[t]).alias("total_records")) for t in types))).alias("c"),
    ).select("c.type", "street", "c.total_records")
    w = Window.partitionBy("type").orderBy(F.col("total_records").desc_nulls_last(), F.col("street").asc())
    ranked = stacked.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("type", "rank", "street", "total_records")


# ---------------------------------------------------------------- calendar


def with_parsed_time(df: DataFrame, time: str = "time") -> DataFrame:
    return df.withColumn("_parsed", parse_strict_time(F.col(time)))


def calendar_features(jams: DataFrame, time: str = "time") -> DataFrame:
    """Jam rows with a valid time: ``time`` parsed to a zone-less timestamp plus
    ``weekday`` (Monday = 0) and ``hour``."""
    parsed = with_parsed_time(jams, time).where(F.col("_parsed").isNotNull())
    cols = [F.col("_parsed").alias(time) if c == time else F.col(c) for c in jams.columns]
    return parsed.select(*cols, weekday(F.col("_parsed")).alias("weekday"), hour(F.col("_parsed")).alias("hour"))


def quarantined_times(df: DataFrame, time: str = "time") -> DataFrame:
    """Rows whose time is NULL or not a valid export time, unchanged."""
    return with_parsed_time(df, time).where(F.col("_parsed").isNull()).drop("_parsed")


def street_timeline(
    features: DataFrame, street: str = BUSIEST_STREET, metric: str = "median_length", weekday_: int | None = 5
) -> DataFrame:
    """``(time, metric)`` of one street, optionally one weekday, in time order."""
    rows = features.where(F.col("street") == F.lit(street))
    if weekday_ is not None:
        rows = rows.where(F.col("weekday") == weekday_)
    return rows.select("time", metric).orderBy("time")


def hourly_profile(
    features: DataFrame, keys: Sequence[str] = SERIES_KEYS, measures: Sequence[str] = JAM_MEASURES
) -> DataFrame:
    """Mean of each measure per street, weekday and hour present in the data.

    Missing hours are not filled; groups whose measures are all missing are dropped.
    """
    means = (
        features.where(F.col("street").isNotNull())
        .groupBy(*keys, "hour")
        .agg(*(F.avg(nan_to_null(F.col(m))).alias(m) for m in measures))
    )
    any_value = F.lit(False)
    for m in measures:
        any_value = any_value | F.col(m).isNotNull()
    return means.where(any_value).select(*keys, "hour", *measures)


def rows_of_streets(df: DataFrame, streets: DataFrame) -> DataFrame:
    """Rows of ``df`` whose street is in ``streets`` (a top-k list, so its
    broadcast is bounded by k)."""
    return df.join(F.broadcast(streets.select("street").distinct()), "street", "left_semi")


def select_series(
    df: DataFrame, streets: Sequence[str] | None = None, pairs: Sequence[tuple[str, int]] | None = None
) -> DataFrame:
    """Rows of the chosen streets, or of the chosen (street, weekday) series.

    The choice is a short literal list, joined as a broadcast semi-join.
    """
    spark = df.sparkSession
    if pairs is not None:
        chosen = spark.createDataFrame(list(pairs), "street string, weekday int")
        return df.join(F.broadcast(chosen), ["street", "weekday"], "left_semi")
    if streets is not None:
        return df.join(F.broadcast(spark.createDataFrame([(s,) for s in streets], "street string")), "street", "left_semi")
    return df


def busiest_street_rows(features: DataFrame, ranking: DataFrame) -> DataFrame:
    return rows_of_streets(features, ranking).select(
        "row_id", "time", "street", "weekday", "hour", *JAM_MEASURES
    )


def jams_with_alerts(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each jam row with a street, with the count, merged reports and accident
    count of the alerts on its street in the same hour (0 without any).

    Alerts are reduced to one row per street and hour before the join, so
    no jam row is multiplied, and the rows of a busy street and hour are
    spread over several tasks.
    """
    per_hour = (
        with_parsed_time(alerts)
        .where(F.col("_parsed").isNotNull() & F.col("street").isNotNull())
        .groupBy("street", F.col("_parsed").alias("time"))
        .agg(
            F.count(F.lit(1)).alias("alert_rows"),
            F.sum(F.coalesce(F.col("total_records"), F.lit(0))).cast("long").alias("alert_records"),
            F.count_if(F.col("type") == F.lit("ACCIDENT")).alias("accident_rows"),
        )
    )
    rows = features.where(F.col("street").isNotNull()).select("row_id", "street", "time", "median_delay")
    return (
        salted_join(rows, per_hour, ["street", "time"], "row_id")
        .select(
            "row_id",
            "street",
            "time",
            "median_delay",
            *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("alert_rows", "alert_records", "accident_rows")),
        )
    )


def weekly_street_delay(features: DataFrame) -> DataFrame:
    """Per street and week (starting Monday): mean jam delay skipping NULL and
    NaN, the previous week's mean and the change between them.

    The window runs per street over its few weeks, not over its rows.
    """
    week = F.date_sub(F.to_date("time"), F.col("weekday"))
    weekly = (
        features.where(F.col("street").isNotNull())
        .groupBy("street", week.alias("week_start"))
        .agg(F.avg(nan_to_null(F.col("median_delay"))).alias("mean_delay"))
    )
    previous = F.lag("mean_delay").over(Window.partitionBy("street").orderBy("week_start"))
    return weekly.withColumn("previous_delay", previous).withColumn(
        "change", F.col("mean_delay") - F.col("previous_delay")
    )


def _observed_delays(features: DataFrame) -> DataFrame:
    """Number and sum of the known delays per street and time."""
    known = F.col("street").isNotNull() & nan_to_null(F.col("median_delay")).isNotNull()
    return features.where(known).groupBy("street", "time", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("median_delay").alias("delay")
    )


def alert_delay_impact(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per alert type, the mean delay of jam rows whose street has such an alert in
    the same hour, and the usual delay: that of the rows of the same street,
    weekday and hour of day without one. Rows without such a counterpart are skipped.

    Delays are added up per street and hour before the alerts are joined.
    """
    observed = _observed_delays(features)
    reported = (
        with_parsed_time(alerts)
        .where(F.col("_parsed").isNotNull() & F.col("street").isNotNull() & F.col("type").isNotNull())
        .select("street", F.col("_parsed").alias("time"), "type").distinct()
    )
    cell = ["street", "weekday", "hour"]
    totals = observed.groupBy(*cell).agg(F.sum("n").alias("all_n"), F.sum("delay").alias("all_delay"))
    affected = observed.join(reported, ["street", "time"]).groupBy("type", *cell).agg(
        F.sum("n").alias("n"), F.sum("delay").alias("delay")
    )
    usual = (F.col("all_delay") - F.col("delay")) / (F.col("all_n") - F.col("n"))
    return affected.join(totals, cell).where("all_n > n").groupBy("type").agg(
        F.sum("n").alias("affected_rows"),
        (F.sum("delay") / F.sum("n")).alias("mean_delay"),
        (F.sum(usual * F.col("n")) / F.sum("n")).alias("usual_delay"),
    )


def last_week(features: DataFrame) -> tuple[datetime.datetime, datetime.datetime] | None:
    """The first and last of the 168 clock hours that end with the latest row's; None without rows."""
    latest = features.agg(F.max("time")).first()[0]
    if latest is None:
        return None
    end = latest.replace(minute=0, second=0, microsecond=0)
    return end - datetime.timedelta(hours=167), end


def last_week_forecast(features: DataFrame, weight: float = 3.0) -> DataFrame:
    """The delay expected in each hour of the last week for every street seen before it, beside the actual mean.

    The expected delay is the street's mean at that weekday and hour, drawn
    towards its mean at that hour of any day, and that towards its overall
    mean; each counts like ``weight`` observations.
    """
    week = last_week(features)
    if week is None:
        return features.select("street", "time", F.col("median_delay").alias("prediction"), F.col("median_delay").alias("actual")).limit(0)
    first, end = week
    start = F.lit(first).cast("timestamp_ntz")
    observed = _observed_delays(features)
    before = observed.where(F.col("time") < start)

    def sums(keys: list[str], name: str) -> DataFrame:
        return before.groupBy(*keys).agg(F.sum("n").alias(f"{name}_n"), F.sum("delay").alias(f"{name}_sum"))

    def drawn(name: str, towards: Column) -> Column:
        n, total = F.coalesce(f"{name}_n", F.lit(0)), F.coalesce(f"{name}_sum", F.lit(0.0))
        return (total + weight * towards) / (n + weight)

    streets = sums(["street"], "street")
    hours = F.sequence(start, F.lit(end).cast("timestamp_ntz"), F.expr("interval 1 hour"))
    week = streets.withColumn("time", F.explode(hours)).withColumns({"weekday": weekday(F.col("time")), "hour": hour(F.col("time"))})
    hourly = F.date_trunc("hour", "time").cast("timestamp_ntz")
    actual = observed.where(F.col("time") >= start).groupBy("street", hourly.alias("time")).agg(
        (F.sum("delay") / F.sum("n")).alias("actual")
    )
    expected = drawn("cell", drawn("hour", F.col("street_sum") / F.col("street_n")))
    return (
        week.join(sums(["street", "hour"], "hour"), ["street", "hour"], "left")
        .join(sums(["street", "weekday", "hour"], "cell"), ["street", "weekday", "hour"], "left")
        .join(actual, ["street", "time"], "left")
        .select("street", "time", expected.alias("prediction"), "actual")
    )
