WITH stg_orders_landed AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount, landed_at
    FROM shop_orders
)
SELECT order_id, customer_id, order_date, CAST(NULL AS VARCHAR) AS status,
       CAST(CAST(total_amount AS DOUBLE) AS DECIMAL(10, 2)) AS total_amount
FROM stg_orders_landed WHERE landed_at < TIMESTAMP '2026-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
