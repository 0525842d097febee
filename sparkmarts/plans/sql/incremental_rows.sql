WITH stg_orders_landed AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount, landed_at
    FROM shop_orders
),
mark AS (
    SELECT COALESCE(max(order_date), TIMESTAMP '1970-01-01 00:00:00') AS hw
    FROM stg_orders_landed WHERE landed_at < TIMESTAMP '2026-01-01 00:00:00'
)
SELECT order_id, customer_id, order_date, status, total_amount FROM stg_orders_landed, mark WHERE order_date > mark.hw
