WITH stg_orders_landed AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount, landed_at
    FROM shop_orders
),
latest_landing AS (
    SELECT order_id, customer_id, order_date, status, total_amount, landed_at
    FROM stg_orders_landed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
)
SELECT order_id, customer_id, order_date, status, total_amount FROM latest_landing
