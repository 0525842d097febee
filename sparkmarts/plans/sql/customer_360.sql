WITH events AS (
  SELECT *, min(ts_ms) OVER (PARTITION BY order_id) AS first_ms
  FROM order_change_log
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, event_id DESC) = 1
), orders AS (
  SELECT order_id, customer_id, order_date::TIMESTAMP AS order_time, status, total_amount::DECIMAL(10, 2) AS amount
  FROM shop_orders
  WHERE order_id NOT IN (SELECT order_id FROM order_change_log)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
  UNION ALL
  SELECT order_id, customer_id, make_timestamp(first_ms * 1000), status, total_amount::DECIMAL(10, 2)
  FROM events WHERE op <> 'd'
), figures AS (
  SELECT customer_id, count(*) AS total_orders, count(*) FILTER (status = 'pending') AS pending_orders,
         sum(amount) FILTER (status = 'completed') AS spend, max(order_time) AS latest
  FROM orders GROUP BY customer_id
), details AS (
  SELECT customer_id, customer_name, lower(email) AS email, country
  FROM customer_extracts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
)
SELECT customer_id, customer_name, email, country, coalesce(total_orders, 0) AS total_orders,
       coalesce(pending_orders, 0) AS pending_orders, coalesce(spend, 0)::DECIMAL(38, 2) AS lifetime_spend,
       latest AS most_recent_order_date
FROM details FULL JOIN figures USING (customer_id)
