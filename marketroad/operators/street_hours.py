"""Jams and alerts hour by hour: spells of congestion, and delays one hour ahead.

Rows are first reduced to one for each street and clock hour. What follows
works on a street's hours in order, whose number grows with the length of the
export and not with its rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketroad.functions.nulls import nan_to_null
from marketroad.functions.times import clock_hour, hour, weekday
from marketroad.operators.traffic import last_week, with_parsed_time
from marketroad.session import shared_dir

#: The weekly pattern of a street, from coarse to fine.
PATTERN = (["street"], ["street", "hour"], ["street", "weekday", "hour"])


def _later(time: str, hours: int | Column) -> Column:
    return F.col(time) + F.make_dt_interval(F.lit(0), F.lit(hours) if isinstance(hours, int) else hours)


def alerts_by_hour(alerts: DataFrame) -> DataFrame:
    """``alert_rows`` of each ``street`` and clock hour ``time``; alerts without a street or a valid time don't count."""
    valid = with_parsed_time(alerts).where(F.col("_parsed").isNotNull() & F.col("street").isNotNull())
    return valid.groupBy("street", clock_hour(F.col("_parsed")).alias("time")).agg(F.count(F.lit(1)).alias("alert_rows"))


def congestion_episodes(features: DataFrame, alerts: DataFrame, level: int = 4) -> DataFrame:
    """Each street's longest runs of clock hours that have a jam of ``level`` or worse.

    ``start_time`` and ``end_time`` (the end of the last hour), the number of
    ``hours``, the longest known delay of any jam in them (``peak_delay``), and
    ``alert_rows``, the street's alerts meanwhile. An hour without such a jam
    ends an episode; midnight doesn't.
    """
    congested = (
        features.where(F.col("street").isNotNull())
        .groupBy("street", clock_hour(F.col("time")).alias("time"))
        .agg(F.max("level").alias("worst"), F.max(nan_to_null(F.col("median_delay"))).alias("delay"))
        .where(F.col("worst") >= level)
    )
    # In unbroken hours, the time less the hour's number in the street stays the same.
    number = F.row_number().over(Window.partitionBy("street").orderBy("time"))
    return (
        congested.join(alerts_by_hour(alerts), ["street", "time"], "left")
        .withColumn("run", _later("time", -number))
        .groupBy("street", "run")
        .agg(
            F.min("time").alias("start_time"),
            F.max(_later("time", 1)).alias("end_time"),
            F.count(F.lit(1)).alias("hours"),
            F.max("delay").alias("peak_delay"),
            F.coalesce(F.sum("alert_rows"), F.lit(0)).cast("long").alias("alert_rows"),
        )
        .drop("run")
    )


def _usual(value: str, weight: float) -> Column:
    """Mean of ``value`` before the last week at that weekday and hour, drawn towards the
    hour's mean of any day, and that towards the street's; each counts like ``weight`` hours."""
    past = F.when(F.col("past"), F.col(value))
    street, *finer = (Window.partitionBy(*keys) for keys in PATTERN)
    usual = F.avg(past).over(street)
    for cell in finer:
        usual = (F.coalesce(F.sum(past).over(cell), F.lit(0.0)) + weight * usual) / (F.count(past).over(cell) + weight)
    return usual


def next_hour_delay_forecast(features: DataFrame, alerts: DataFrame, weight: float = 3.0) -> DataFrame:
    """The delay expected in each hour of the last week, from what was known when it began, beside the actual mean.

    One row for every hour and every street with a known delay before that
    week. The street's usual delay at that time of the week is corrected by how
    unusual the hour before was: its delay, and the alerts reported in it. How
    much either counts is fitted by least squares to all hours before the week.
    """
    week = last_week(features)
    if week is None:
        return features.select("street", "time", F.col("median_delay").alias("prediction"), F.col("median_delay").alias("actual")).limit(0)
    start, end = (F.lit(t).cast("timestamp_ntz") for t in week)
    delay = nan_to_null(F.col("median_delay"))
    observed = (
        features.where(F.col("street").isNotNull() & delay.isNotNull())
        .groupBy("street", clock_hour(F.col("time")).alias("time")).agg(F.avg(delay).alias("delay"))
    )
    # Street hours are few beside the rows, and stored, so that each export is read once for them.
    shared_dir(features.sparkSession)
    observed = observed.checkpoint()
    streets = observed.where(F.col("time") < start).select("street").distinct()
    ahead = streets.withColumn("time", F.explode(F.sequence(start, end, F.expr("interval 1 hour"))))
    hours = observed.where(F.col("time") < start).unionByName(
        ahead.join(observed.where(F.col("time") >= start), ["street", "time"], "left")
    )
    before = alerts_by_hour(alerts).select("street", _later("time", 1).alias("time"), F.log1p("alert_rows").alias("alerts"))
    hours = (
        hours.join(before, ["street", "time"], "left").fillna(0.0, ["alerts"])
        .withColumns({"past": F.col("time") < start, "weekday": weekday(F.col("time")), "hour": hour(F.col("time"))})
        .withColumns({"usual": _usual("delay", weight), "more_alerts": F.col("alerts") - _usual("alerts", weight)})
    )
    in_order = Window.partitionBy("street").orderBy("time")
    follows = F.lag("time").over(in_order) == _later("time", -1)
    longer = F.when(follows, F.lag(F.col("delay") - F.col("usual")).over(in_order))
    hours = hours.withColumn("longer", F.coalesce(longer, F.lit(0.0))).checkpoint()

    known = {"a": F.col("longer"), "b": F.col("more_alerts"), "y": F.col("delay") - F.col("usual")}
    sums = hours.where("past").agg(
        *(F.coalesce(F.sum(known[i] * known[j]), F.lit(0.0)).alias(i + j) for i, j in ("aa", "ab", "bb", "ay", "by"))
    ).first()
    # Least squares of smallest length: without any alerts, say, they count nothing.
    (by_delay, by_alerts), *_ = np.linalg.lstsq(
        np.array([[sums["aa"], sums["ab"]], [sums["ab"], sums["bb"]]]), np.array([sums["ay"], sums["by"]]), rcond=1e-12
    )
    prediction = F.col("usual") + float(by_delay) * F.col("longer") + float(by_alerts) * F.col("more_alerts")
    return hours.where("not past").select("street", "time", prediction.alias("prediction"), F.col("delay").alias("actual"))
