WITH stg_orders AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount
    FROM shop_orders
),
stg_order_items AS (
    SELECT order_item_id, order_id, product_id, product_name, category,
           CAST(unit_price AS DECIMAL(10, 2)) AS unit_price, quantity,
           CAST(subtotal AS DECIMAL(10, 2)) AS subtotal
    FROM shop_order_lines
),
fct_daily_sales AS (
    SELECT CAST(o.order_date AS DATE) AS order_day, i.category,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
           CAST(sum(i.quantity) AS BIGINT) AS items_sold,
           CAST(round(sum(i.subtotal), 2) AS DECIMAL(38, 2)) AS gross_revenue,
           CAST(round(sum(CASE WHEN o.status = 'completed' THEN i.subtotal ELSE 0 END), 2) AS DECIMAL(38, 2)) AS net_revenue
    FROM stg_orders o JOIN stg_order_items i ON o.order_id = i.order_id
    GROUP BY 1, 2
)
SELECT CAST(count(DISTINCT order_day) AS BIGINT) AS active_days FROM fct_daily_sales
