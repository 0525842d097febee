WITH stg_orders AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount
    FROM shop_orders
)
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(COALESCE(sum(CASE WHEN status = 'completed' THEN total_amount END), 0) AS DECIMAL(38, 2)) AS net_sales_revenue,
       CAST(COALESCE(sum(CASE WHEN status = 'completed' THEN total_amount END), 0) AS DOUBLE) / NULLIF(count(*), 0) AS average_order_value
FROM stg_orders
