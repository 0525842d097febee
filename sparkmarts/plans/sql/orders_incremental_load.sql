WITH stg_orders_landed AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount, landed_at
    FROM shop_orders
),
run1 AS (
    SELECT order_id, customer_id, order_date, status, total_amount FROM stg_orders_landed WHERE landed_at < TIMESTAMP '2026-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
),
picked AS (
    SELECT order_id, customer_id, order_date, status, total_amount FROM stg_orders_landed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
        AND order_date > (SELECT COALESCE(max(order_date), TIMESTAMP '1970-01-01') FROM run1)
)
SELECT * FROM run1 WHERE order_id NOT IN (SELECT order_id FROM picked)
UNION ALL
SELECT * FROM picked
