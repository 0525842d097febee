WITH stg_orders AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount
    FROM shop_orders
)
SELECT order_id, customer_id, order_date FROM stg_orders WHERE order_date > TIMESTAMP '2026-07-01 00:00:00' + INTERVAL 1 HOUR
