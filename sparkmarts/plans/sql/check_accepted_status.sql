WITH stg_orders AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount
    FROM shop_orders
)
SELECT * FROM stg_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'returned', 'cancelled')
