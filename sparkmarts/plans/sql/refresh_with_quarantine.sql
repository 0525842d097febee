WITH customers AS (
  SELECT DISTINCT customer_id, name, lower(email) AS email, country, created_at FROM shop_customers
), bad_customers AS (
  SELECT customer_id, 'missing_email' AS reason, count(*) AS row_count FROM customers WHERE email IS NULL GROUP BY customer_id
  UNION ALL
  SELECT customer_id, 'repeated_key', count(*) - 1 FROM customers WHERE email IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
), orders AS (
  SELECT order_id, customer_id, order_date::TIMESTAMP AS order_date, status
  FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
), judged_orders AS (
  SELECT order_id,
         CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE email IS NOT NULL) THEN 'unknown_customer'
              WHEN status IS NULL OR status NOT IN ('completed', 'returned', 'cancelled') THEN 'bad_status'
              WHEN order_date > TIMESTAMP '2026-07-01 01:00:00' THEN 'future_date' END AS reason
  FROM orders
), lines AS (
  SELECT DISTINCT order_item_id, order_id, product_id, product_name, category, unit_price::DECIMAL(10, 2) AS unit_price,
         quantity, subtotal::DECIMAL(10, 2) AS subtotal
  FROM shop_order_lines
), judged_lines AS (
  SELECT order_item_id,
         CASE WHEN order_id NOT IN (SELECT order_id FROM judged_orders WHERE reason IS NULL) THEN 'unknown_order'
              WHEN subtotal IS NULL OR unit_price <= 0 OR quantity <= 0 OR subtotal <= 0 THEN 'bad_amount'
              WHEN category IS NULL THEN 'missing_category' END AS reason
  FROM lines
)
SELECT 'stg_customers' AS relation, customer_id AS row_key, reason, row_count FROM bad_customers
UNION ALL
SELECT 'stg_orders', order_id, reason, count(*) FROM judged_orders WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'stg_order_items', order_item_id, reason, count(*) FROM judged_lines WHERE reason IS NOT NULL GROUP BY ALL
