"""Plain SQL statements of two segmentation results (year 1997, quintiles), for
DuckDB over the tables registered as views under their own names."""

_YEAR = "o.order_date >= TIMESTAMP '1997-01-01' AND o.order_date < TIMESTAMP '1998-01-01'"

RFM_FREQUENCY_MONETARY_SQL = f"""
SELECT o.customer_id, CAST(count(*) AS BIGINT) AS frequency,
       CAST(sum(d.unit_price * d.quantity) AS DECIMAL(38,4)) AS amount
FROM order_headers o JOIN order_details d ON o.order_id = d.order_id
WHERE {_YEAR}
GROUP BY o.customer_id
"""

SEGMENT_CASE = """
CASE WHEN regexp_full_match(rfm_class, '[4-5][4-5][4-5]') THEN 'Best Customers'
     WHEN regexp_full_match(rfm_class, '[2-4][3-4][4-5]') THEN 'Loyal Customers'
     WHEN regexp_full_match(rfm_class, '[3-5][1-3][1-3]') THEN 'Potential Loyalist'
     WHEN regexp_full_match(rfm_class, '[4-5][1-3][1-3]') THEN 'New Customers'
     WHEN regexp_full_match(rfm_class, '[2-3][2-3][2-4]') THEN 'Need Attention/Hibernating'
     WHEN rfm_class = '111' THEN 'Lost'
     ELSE NULL END
"""

RFM_SEGMENTS_CONVENTIONAL_SQL = f"""
WITH latest AS (
  SELECT o.customer_id,
         CAST(date_diff('day', CAST(max(o.order_date) AS DATE), DATE '1997-12-31') AS INTEGER) AS recency
  FROM order_headers o WHERE {_YEAR} AND o.customer_id IS NOT NULL GROUP BY o.customer_id
), fm AS (
  SELECT o.customer_id, count(DISTINCT o.order_id) AS frequency, sum(d.unit_price * d.quantity) AS amount
  FROM order_headers o JOIN order_details d ON o.order_id = d.order_id
  WHERE {_YEAR} AND o.customer_id IS NOT NULL GROUP BY o.customer_id
), s AS (
  SELECT latest.customer_id,
         ntile(5) OVER (ORDER BY recency DESC, latest.customer_id) AS r,
         ntile(5) OVER (ORDER BY frequency ASC, latest.customer_id) AS f,
         ntile(5) OVER (ORDER BY amount ASC, latest.customer_id) AS m
  FROM latest JOIN fm ON latest.customer_id = fm.customer_id
), c AS (
  SELECT customer_id, concat(CAST(r AS VARCHAR), CAST(f AS VARCHAR), CAST(m AS VARCHAR)) AS rfm_class FROM s
)
SELECT customer_id, rfm_class, {SEGMENT_CASE} AS rfm_category FROM c
"""
