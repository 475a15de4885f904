"""Plain SQL statements of what the traffic and validation jobs return (default
parameters), for DuckDB over the tables registered as views under their own
names."""

from marketroad.sources.tables import SCHEMAS

_PARSE = (
    "CASE WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.000') "
    "THEN try_strptime(time, '%Y-%m-%d %H:%M:%S.000') END"
)


def _avg(column: str) -> str:
    """Mean skipping NULL and NaN."""
    return f"avg({column}) FILTER (WHERE NOT isnan({column}))"




CALENDAR_FEATURES_SQL = f"""
SELECT row_id, t AS time, city, street, end_node, level, median_length, median_speed_kmh, median_delay,
       total_records, CAST(isodow(t) - 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour
FROM (SELECT row_id, {_PARSE} AS t, city, street, end_node, level, median_length, median_speed_kmh,
             median_delay, total_records FROM jams)
WHERE t IS NOT NULL
"""

_FEATURES = f"(SELECT * FROM ({CALENDAR_FEATURES_SQL}) WHERE street IS NOT NULL)"


def _profile_select(source: str) -> str:
    return f"""
SELECT * FROM (
  SELECT street, weekday, hour,
         {_avg('median_length')} AS median_length,
         {_avg('median_speed_kmh')} AS median_speed_kmh,
         {_avg('median_delay')} AS median_delay
  FROM {source}
  GROUP BY street, weekday, hour
) WHERE median_length IS NOT NULL OR median_speed_kmh IS NOT NULL OR median_delay IS NOT NULL
"""


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS rows, "
    f"count(*) - count(*) FILTER (WHERE {f.name} IS NULL{' OR isnan(' + f.name + ')' if f.dataType.simpleString() == 'double' else ''}) AS present, "
    f"count(*) FILTER (WHERE {f.name} IS NULL{' OR isnan(' + f.name + ')' if f.dataType.simpleString() == 'double' else ''}) AS missing "
    f"FROM {table}"
    for table in ("jams", "irregularities", "alerts")
    for f in SCHEMAS[table].fields
)

TIME_COVERAGE_SQL = f"""
SELECT 'jams' AS table_name, min(t) AS first_time, max(t) AS last_time FROM (SELECT {_PARSE} AS t FROM jams)
UNION ALL
SELECT 'alerts', min(t), max(t) FROM (SELECT {_PARSE} AS t FROM alerts)
"""

JAM_STREET_RANKING_SQL = f"""
SELECT street, median_length, median_speed_kmh, median_delay, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY median_length DESC NULLS LAST, street) AS rank FROM (
    SELECT street, {_avg('median_length')} AS median_length, {_avg('median_speed_kmh')} AS median_speed_kmh,
           {_avg('median_delay')} AS median_delay
    FROM jams WHERE street IS NOT NULL GROUP BY street)
) WHERE rank <= 10
"""

IRREGULARITY_STREET_RANKING_SQL = f"""
SELECT street, median_length, median_speed, median_delay_seconds, median_regular_speed, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY median_length DESC NULLS LAST, street) AS rank FROM (
    SELECT street, {_avg('median_length')} AS median_length, {_avg('median_speed')} AS median_speed,
           {_avg('median_delay_seconds')} AS median_delay_seconds,
           {_avg('median_regular_speed')} AS median_regular_speed
    FROM irregularities WHERE street IS NOT NULL GROUP BY street)
) WHERE rank <= 10
"""

ALERT_TYPE_COUNTS_SQL = """
SELECT 'all' AS scope, type, count(*) AS alerts FROM alerts WHERE type IS NOT NULL GROUP BY type
UNION ALL
SELECT 'street', type, count(*) FROM alerts
WHERE type IS NOT NULL AND street = 'Tol Lingkar Cakrawala' GROUP BY type
"""

_TYPES = (("JAM", "jam"), ("HAZARD", "hazard"), ("WEATHERHAZARD", "weatherhazard"),
          ("ACCIDENT", "accident"), ("ROAD_CLOSED", "road_closed"), ("MISC", "misc"))

ALERT_PIVOT_SQL = (
    "SELECT street, "
    + ", ".join(f"CAST(sum(CASE WHEN type = '{t}' THEN coalesce(total_records, 0) END) AS BIGINT) AS {c}" for t, c in _TYPES)
    + " FROM alerts WHERE street IS NOT NULL AND type IN ("
    + ", ".join(f"'{t}'" for t, _ in _TYPES)
    + ") GROUP BY street"
)

ALERT_HOTSPOTS_SQL = f"""
WITH p AS ({ALERT_PIVOT_SQL}),
s AS (SELECT 'ACCIDENT' AS type, street, accident AS total_records FROM p
      UNION ALL SELECT 'ROAD_CLOSED', street, road_closed FROM p
      UNION ALL SELECT 'WEATHERHAZARD', street, weatherhazard FROM p)
SELECT type, rank, street, total_records FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY type ORDER BY total_records DESC NULLS LAST, street) AS INTEGER) AS rank
  FROM s) WHERE rank <= 10
"""

STREET_TIMELINE_SQL = f"""
SELECT time, median_length FROM ({CALENDAR_FEATURES_SQL})
WHERE street = 'Tol Lingkar Cakrawala' AND weekday = 5
"""

HOURLY_PROFILE_SQL = _profile_select(_FEATURES)

EXPLORATION_HOTSPOT_PROFILES_SQL = f"""
SELECT * FROM ({HOURLY_PROFILE_SQL}) WHERE street IN (SELECT street FROM ({IRREGULARITY_STREET_RANKING_SQL}))
"""

BUSIEST_STREET_ROWS_SQL = f"""
SELECT row_id, time, street, weekday, hour, median_length, median_speed_kmh, median_delay
FROM ({CALENDAR_FEATURES_SQL}) WHERE street IN (SELECT street FROM ({JAM_STREET_RANKING_SQL}))
"""

_NUMBERED = f"""
(SELECT *, row_number() OVER (PARTITION BY street, weekday ORDER BY row_id) - 1 AS pos,
        count(*) OVER (PARTITION BY street, weekday) AS n FROM {_FEATURES})
"""

_SPLIT_COLS = "street, weekday, pos, {part} AS part, row_id, time, hour, median_length, median_speed_kmh, median_delay"

VALIDATION_SPLIT_SQL = f"""
SELECT {_SPLIT_COLS.format(part="'train'")} FROM {_NUMBERED} WHERE pos <= floor(0.8 * n)
UNION ALL
SELECT {_SPLIT_COLS.format(part="'validation'")} FROM {_NUMBERED} WHERE pos >= floor(0.8 * n)
"""

VALIDATION_SPLIT_DISJOINT_SQL = f"""
SELECT {_SPLIT_COLS.format(part="'train'")} FROM {_NUMBERED} WHERE pos < floor(0.8 * n)
UNION ALL
SELECT {_SPLIT_COLS.format(part="'validation'")} FROM {_NUMBERED} WHERE pos >= floor(0.8 * n)
"""

TRAINING_PROFILES_SQL = _profile_select(f"(SELECT * FROM ({VALIDATION_SPLIT_SQL}) WHERE part = 'train')")

TRAIN_TEST_SPLIT_SQL = f"""
SELECT street, weekday, pos, hour, median_delay,
       CASE WHEN pos < floor(0.9 * n) THEN 'train' ELSE 'test' END AS part
FROM (SELECT *, row_number() OVER (PARTITION BY street, weekday ORDER BY hour) - 1 AS pos,
             count(*) OVER (PARTITION BY street, weekday) AS n FROM ({TRAINING_PROFILES_SQL}))
"""

SERIES_INVENTORY_SQL = f"""
WITH s AS ({VALIDATION_SPLIT_SQL}),
sizes AS (SELECT street, weekday, max(pos) + 1 AS rows,
                 count(*) FILTER (WHERE part = 'train') AS train_rows,
                 count(*) FILTER (WHERE part = 'validation') AS validation_rows,
                 min(time) AS first_time, max(time) AS last_time
          FROM s GROUP BY street, weekday),
pts AS (SELECT street, weekday, count(*) AS profile_points FROM ({TRAINING_PROFILES_SQL}) GROUP BY street, weekday)
SELECT sizes.street, sizes.weekday, rows, train_rows, validation_rows, coalesce(profile_points, 0) AS profile_points,
       first_time, last_time
FROM sizes LEFT JOIN pts ON sizes.street = pts.street AND sizes.weekday = pts.weekday
"""

MISSING_PROFILE_HOURS_SQL = f"""
WITH p AS ({TRAINING_PROFILES_SQL}),
d AS (SELECT DISTINCT street, weekday FROM p),
g AS (SELECT street, weekday, CAST(h.hour AS INTEGER) AS hour FROM d, (SELECT unnest(range(24)) AS hour) h)
SELECT g.street, g.weekday, g.hour FROM g
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.street = g.street AND p.weekday = g.weekday AND p.hour = g.hour)
"""

OUT_OF_ORDER_ROWS_SQL = f"""
SELECT row_id, time, street, CAST(floor(date_diff('second', time, latest) / 3600) AS BIGINT) AS behind_hours
FROM (SELECT row_id, time, street,
             max(time) OVER (ORDER BY row_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM ({CALENDAR_FEATURES_SQL}))
WHERE time < latest
"""

DUPLICATE_JAM_ROWS_SQL = """
SELECT row_id, count(*) AS copies FROM jams
GROUP BY row_id, time, city, street, end_node, level, median_length, median_speed_kmh, median_delay, total_records
HAVING count(*) > 1
"""

JAMS_WITH_ALERTS_SQL = f"""
WITH a AS (
  SELECT street, t AS time, count(*) AS alert_rows, sum(coalesce(total_records, 0)) AS alert_records,
         count(*) FILTER (WHERE type = 'ACCIDENT') AS accident_rows
  FROM (SELECT street, type, total_records, {_PARSE} AS t FROM alerts)
  WHERE t IS NOT NULL AND street IS NOT NULL GROUP BY street, t)
SELECT f.row_id, f.street, f.time, f.median_delay,
       CAST(coalesce(a.alert_rows, 0) AS BIGINT) AS alert_rows,
       CAST(coalesce(a.alert_records, 0) AS BIGINT) AS alert_records,
       CAST(coalesce(a.accident_rows, 0) AS BIGINT) AS accident_rows
FROM {_FEATURES} f LEFT JOIN a ON f.street = a.street AND f.time = a.time
"""

FORECAST_MAPE_SQL = f"""
WITH s AS ({VALIDATION_SPLIT_SQL}), p AS ({TRAINING_PROFILES_SQL}),
v AS (SELECT s.street, s.weekday, s.median_delay AS actual, p.median_delay AS pred
      FROM s LEFT JOIN p ON s.street = p.street AND s.weekday = p.weekday AND s.hour = p.hour
      WHERE s.part = 'validation')
SELECT street, weekday, count(*) AS n,
       avg(abs(actual - pred) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM v WHERE actual IS NOT NULL AND NOT isnan(actual) AND pred IS NOT NULL
GROUP BY street, weekday
"""

PERSISTENCE_BASELINE_MAPE_SQL = f"""
WITH t AS ({TRAIN_TEST_SPLIT_SQL}),
last AS (SELECT street, weekday, arg_max(median_delay, pos) AS pred FROM t WHERE part = 'train' GROUP BY street, weekday)
SELECT t.street, t.weekday, count(*) AS n,
       avg(abs(t.median_delay - last.pred) / greatest(abs(t.median_delay), 2.220446049250313e-16)) AS mape
FROM t JOIN last ON t.street = last.street AND t.weekday = last.weekday
WHERE t.part = 'test' AND t.median_delay IS NOT NULL AND last.pred IS NOT NULL
GROUP BY t.street, t.weekday
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount,
       CASE WHEN o.order_id IS NULL AND p.product_id IS NULL THEN 'missing_both'
            WHEN o.order_id IS NULL THEN 'missing_order' ELSE 'missing_product' END AS problem
FROM order_details d
LEFT JOIN order_headers o ON d.order_id = o.order_id
LEFT JOIN products p ON d.product_id = p.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL
"""

ORPHAN_ORDER_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS problem
FROM order_headers o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE c.customer_id IS NULL
"""

STREAM_ALERT_TYPE_COUNTS_SQL = """
SELECT type, count(*) AS alerts FROM alerts WHERE type IS NOT NULL GROUP BY type
"""

JAMS_STREAM_INGEST_SQL = f"""
SELECT * FROM ({CALENDAR_FEATURES_SQL}) QUALIFY row_number() OVER (PARTITION BY row_id) = 1
"""

# Series are keyed by street and weekday, so keeping the busiest streets
# before or after the split gives the same profiles.
TRAFFIC_PREPARATION_SQL = f"""
SELECT * FROM ({TRAINING_PROFILES_SQL}) WHERE street IN (SELECT street FROM ({JAM_STREET_RANKING_SQL}))
"""

WEEKLY_STREET_DELAY_SQL = f"""
SELECT street, week_start, mean_delay,
       lag(mean_delay) OVER (PARTITION BY street ORDER BY week_start) AS previous_delay,
       mean_delay - lag(mean_delay) OVER (PARTITION BY street ORDER BY week_start) AS change
FROM (
  SELECT street, CAST(time AS DATE) - CAST(weekday AS INTEGER) AS week_start, {_avg('median_delay')} AS mean_delay
  FROM {_FEATURES} GROUP BY 1, 2
)
"""

CONGESTION_EPISODES_SQL = f"""
WITH hours AS (
  SELECT street, date_trunc('hour', time) AS h, max(median_delay) FILTER (WHERE NOT isnan(median_delay)) AS delay
  FROM {_FEATURES} GROUP BY 1, 2 HAVING max(level) >= 4
),
reported AS (
  SELECT street, date_trunc('hour', t) AS h, count(*) AS n FROM (SELECT street, {_PARSE} AS t FROM alerts)
  WHERE street IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
),
begun AS (
  SELECT *, CASE WHEN lag(h) OVER w = h - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS new
  FROM hours LEFT JOIN reported USING (street, h) WINDOW w AS (PARTITION BY street ORDER BY h)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY street ORDER BY h) AS episode FROM begun)
SELECT street, min(h) AS start_time, max(h) + INTERVAL 1 HOUR AS end_time, count(*) AS hours,
       max(delay) AS peak_delay, CAST(coalesce(sum(n), 0) AS BIGINT) AS alert_rows
FROM numbered GROUP BY street, episode
"""
