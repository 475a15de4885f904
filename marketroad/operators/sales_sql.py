"""Plain SQL statements of what the sales reports return (default parameters),
written for DuckDB over the tables registered as views under their own names.
The test suite runs them beside the Spark jobs and compares the results."""

YEAR_1997 = "order_date >= TIMESTAMP '1997-01-01' AND order_date < TIMESTAMP '1998-01-01'"

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM order_headers
WHERE {YEAR_1997}
GROUP BY 1
"""

EMPLOYEES_BY_TITLE_SQL = """
SELECT last_name, first_name, title FROM employees WHERE title = 'Sales Representative'
"""

TOP_ORDER_LINES_SQL = """
SELECT d.order_id, d.quantity, p.product_name, o.order_date
FROM order_details d
JOIN order_headers o ON d.order_id = o.order_id
JOIN products p ON d.product_id = p.product_id
WHERE o.order_date >= TIMESTAMP '1997-01-01' AND o.order_date < TIMESTAMP '1997-02-01'
ORDER BY d.quantity DESC, d.order_id, d.product_id
LIMIT 5
"""

PRODUCT_BUYERS_SQL = """
SELECT d.order_id, p.product_name, o.order_date, c.company_name
FROM order_details d
JOIN products p ON d.product_id = p.product_id
JOIN order_headers o ON d.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
WHERE p.product_name = 'Chai'
  AND o.order_date >= TIMESTAMP '1997-06-01' AND o.order_date < TIMESTAMP '1997-07-01'
ORDER BY d.order_id, d.product_id
LIMIT 1000
"""

ORDER_VALUE_BANDS_SQL = """
SELECT band, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM (
  SELECT order_id,
         CASE WHEN unit_price * quantity <= 100 THEN '<=100'
              WHEN unit_price * quantity <= 250 THEN '100<x<=250'
              WHEN unit_price * quantity <= 500 THEN '250<x<=500'
              ELSE '>500' END AS band
  FROM order_details
) GROUP BY band
"""

HIGH_VOLUME_CUSTOMERS_SQL = """
SELECT c.company_name, CAST(sum(d.quantity) AS BIGINT) AS quantity
FROM customers c
JOIN order_headers o ON c.customer_id = o.customer_id
JOIN order_details d ON d.order_id = o.order_id
WHERE o.order_date >= TIMESTAMP '1997-01-01' AND o.order_date < TIMESTAMP '1998-01-01'
GROUP BY c.company_name
HAVING sum(d.quantity) > 500
ORDER BY quantity DESC
"""

MONTHLY_TOP_LINES_SQL = """
SELECT month, product_name, quantity FROM (
  SELECT CAST(month(o.order_date) AS INTEGER) AS month, p.product_name, d.quantity,
         row_number() OVER (PARTITION BY month(o.order_date)
                            ORDER BY d.quantity DESC, d.order_id, d.product_id) AS rn
  FROM order_details d
  JOIN order_headers o ON d.order_id = o.order_id
  JOIN products p ON d.product_id = p.product_id
  WHERE o.order_date >= TIMESTAMP '1997-01-01' AND o.order_date < TIMESTAMP '1998-01-01'
) WHERE rn <= 5
"""

DISCOUNTED_LINES_SQL = """
SELECT d.order_id, d.product_id, p.product_name, d.unit_price, d.discount,
       CAST(d.unit_price * (1 - d.discount) AS DECIMAL(25,6)) AS discount_price
FROM order_details d JOIN products p ON d.product_id = p.product_id
"""

ORDER_INVOICES_SQL = """
SELECT o.customer_id, c.company_name, o.order_id, o.order_date, o.required_date, o.shipped_date
FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
"""

CUSTOMER_INVOICE_LOOKUP_SQL = f"""
WITH busiest AS (
  SELECT customer_id FROM order_headers WHERE customer_id IS NOT NULL
  GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1
)
SELECT * FROM ({ORDER_INVOICES_SQL}) WHERE customer_id = (SELECT customer_id FROM busiest)
"""

STREAM_MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM order_headers WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(month(o.order_date) AS INTEGER) AS month, c.category_name,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(d.unit_price * d.quantity * (1 - d.discount)) AS DECIMAL(38,6)) AS revenue
FROM order_details d
JOIN order_headers o ON d.order_id = o.order_id
JOIN products p ON d.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
WHERE o.{YEAR_1997}
GROUP BY 1, 2
"""

SALES_MART_SQL = """
WITH alike AS (
  SELECT lower(trim(customer_id)) AS folded, min(customer_id) AS customer_id, min(company_name) AS company_name
  FROM customers GROUP BY 1 HAVING count(*) = 1
)
SELECT d.order_id, o.order_date, coalesce(c.customer_id, a.customer_id, o.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN c.company_name ELSE a.company_name END AS company_name,
       p.product_id, p.product_name, g.category_name, s.company_name AS supplier_name,
       d.unit_price, d.quantity, d.discount,
       CAST(d.unit_price * d.quantity * (1 - d.discount) AS DECIMAL(38,6)) AS revenue
FROM order_details d
JOIN order_headers o ON d.order_id = o.order_id
JOIN products p ON d.product_id = p.product_id
LEFT JOIN categories g ON p.category_id = g.category_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN alike a ON lower(trim(o.customer_id)) = a.folded
"""

# Equal lifts are told apart by 15 decimal places of the shared part, enough for a million orders.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE product_id IN (SELECT product_id FROM products)),
sold AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1),
pair AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_orders
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
lifted AS (
  SELECT pair.*, x.n AS own, y.n AS others, (SELECT count(DISTINCT order_id) FROM basket) AS orders
  FROM pair JOIN sold x ON x.product_id = pair.product_id JOIN sold y ON y.product_id = other_product_id
)
SELECT product_id, other_product_id, shared_orders, shared_orders / own AS confidence,
       shared_orders / own / (others / orders) AS lift,
       CAST(row_number() OVER (PARTITION BY product_id
            ORDER BY shared_orders * 1000000000000000::HUGEINT // others DESC, other_product_id) AS INTEGER) AS rank
FROM lifted WHERE shared_orders >= 5 AND shared_orders * orders > own * others
QUALIFY rank <= 5
"""
