WITH stg_orders AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount
    FROM shop_orders
),
time_spine AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) AS t(d)
),
daily AS (
    SELECT CAST(order_date AS DATE) AS metric_day,
           CAST(count(*) AS BIGINT) AS total_orders,
       CAST(COALESCE(sum(CASE WHEN status = 'completed' THEN total_amount END), 0) AS DECIMAL(38, 2)) AS net_sales_revenue,
       CAST(COALESCE(sum(CASE WHEN status = 'completed' THEN total_amount END), 0) AS DOUBLE) / NULLIF(count(*), 0) AS average_order_value
    FROM stg_orders GROUP BY 1
)
SELECT s.date_day, CAST(COALESCE(d.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(d.net_sales_revenue, 0) AS DECIMAL(38, 2)) AS net_sales_revenue,
       d.average_order_value
FROM time_spine s LEFT JOIN daily d ON d.metric_day = s.date_day
