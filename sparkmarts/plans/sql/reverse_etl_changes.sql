WITH states AS (
  SELECT unnest(['then', 'now']) AS state
), customers AS (
  SELECT state, customer_id, name, lower(email) AS email, country, created_at::TIMESTAMP AS created_at
  FROM shop_customers, states
  WHERE state = 'now' OR created_at::TIMESTAMP < TIMESTAMP '2026-06-01 00:00:00'
), orders AS (
  SELECT state, order_id, customer_id, order_date::TIMESTAMP AS order_date, status, total_amount::DECIMAL(10, 2) AS total_amount
  FROM shop_orders, states
  WHERE state = 'now' OR landed_at < TIMESTAMP '2026-06-01 00:00:00'
), profiles AS (
  SELECT DISTINCT c.*, coalesce(total_orders, 0) AS total_orders, coalesce(spend, 0) AS spend, first_date, last_date
  FROM customers c
  LEFT JOIN (
    SELECT state, customer_id, count(*) AS total_orders, sum(total_amount) FILTER (status = 'completed') AS spend,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM orders GROUP BY state, customer_id
  ) USING (state, customer_id)
), sales AS (
  SELECT state, order_date::DATE AS order_day, category, count(DISTINCT order_id) AS total_orders, sum(quantity) AS units,
         sum(subtotal::DECIMAL(10, 2)) AS gross,
         sum(CASE WHEN status = 'completed' THEN subtotal::DECIMAL(10, 2) ELSE 0 END) AS net
  FROM orders JOIN shop_order_lines USING (order_id)
  GROUP BY ALL
), kept_profiles AS (
  SELECT customer_id FROM profiles WHERE state = 'now' GROUP BY customer_id HAVING count(*) = 1
), new_profiles AS (
  SELECT * EXCLUDE (state) FROM profiles WHERE state = 'now' AND customer_id IN (FROM kept_profiles)
  EXCEPT SELECT * EXCLUDE (state) FROM profiles WHERE state = 'then'
), new_sales AS (
  SELECT * EXCLUDE (state) FROM sales WHERE state = 'now' EXCEPT SELECT * EXCLUDE (state) FROM sales WHERE state = 'then'
)
SELECT 'operational_customer_profiles' AS target_table, customer_id, NULL::VARCHAR AS order_day, NULL::VARCHAR AS category,
       CASE WHEN customer_id IN (SELECT customer_id FROM profiles WHERE state = 'then') THEN 'update' ELSE 'insert' END AS change,
       total_orders, spend::DOUBLE AS amount
FROM new_profiles
UNION ALL
SELECT 'operational_customer_profiles', customer_id, NULL, NULL, 'conflict', NULL, NULL
FROM profiles WHERE state = 'now' GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'operational_daily_category_metrics', NULL, n.order_day::VARCHAR, n.category,
       CASE WHEN t.state IS NULL THEN 'insert' ELSE 'update' END, n.total_orders, n.net::DOUBLE
FROM new_sales n
LEFT JOIN sales t ON t.state = 'then' AND t.order_day = n.order_day AND t.category IS NOT DISTINCT FROM n.category
