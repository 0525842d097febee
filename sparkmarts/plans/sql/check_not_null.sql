WITH stg_customers AS (
    SELECT customer_id, name AS customer_name, lower(email) AS email, country,
           CAST(created_at AS TIMESTAMP) AS created_at
    FROM shop_customers
),
stg_orders AS (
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
dim_customers AS (
    SELECT c.customer_id, c.customer_name, c.email, c.country, c.created_at AS registered_at,
           CAST(COALESCE(s.n, 0) AS BIGINT) AS total_orders,
           CAST(COALESCE(s.spend, 0) AS DECIMAL(38, 2)) AS lifetime_spend,
           s.first_order AS first_order_date, s.last_order AS most_recent_order_date
    FROM stg_customers c
    LEFT JOIN (
        SELECT customer_id, count(*) AS n,
               sum(CASE WHEN status = 'completed' THEN total_amount END) AS spend,
               min(order_date) AS first_order, max(order_date) AS last_order
        FROM stg_orders GROUP BY customer_id
    ) s ON c.customer_id = s.customer_id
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
SELECT 'stg_customers' AS relation, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS relation, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_rows FROM stg_customers
UNION ALL
SELECT 'stg_customers' AS relation, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_rows FROM stg_customers
UNION ALL
SELECT 'stg_orders' AS relation, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS relation, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS relation, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_rows FROM stg_orders
UNION ALL
SELECT 'stg_orders' AS relation, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_rows FROM stg_orders
UNION ALL
SELECT 'stg_order_items' AS relation, 'order_item_id' AS column_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_rows FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS relation, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS relation, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_rows FROM stg_order_items
UNION ALL
SELECT 'stg_order_items' AS relation, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows FROM stg_order_items
UNION ALL
SELECT 'dim_customers' AS relation, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS relation, 'total_orders' AS column_name, CAST(count(*) FILTER (WHERE total_orders IS NULL) AS BIGINT) AS null_rows FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS relation, 'lifetime_spend' AS column_name, CAST(count(*) FILTER (WHERE lifetime_spend IS NULL) AS BIGINT) AS null_rows FROM dim_customers
UNION ALL
SELECT 'fct_daily_sales' AS relation, 'order_day' AS column_name, CAST(count(*) FILTER (WHERE order_day IS NULL) AS BIGINT) AS null_rows FROM fct_daily_sales
UNION ALL
SELECT 'fct_daily_sales' AS relation, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_rows FROM fct_daily_sales
UNION ALL
SELECT 'fct_daily_sales' AS relation, 'total_orders' AS column_name, CAST(count(*) FILTER (WHERE total_orders IS NULL) AS BIGINT) AS null_rows FROM fct_daily_sales
UNION ALL
SELECT 'fct_daily_sales' AS relation, 'gross_revenue' AS column_name, CAST(count(*) FILTER (WHERE gross_revenue IS NULL) AS BIGINT) AS null_rows FROM fct_daily_sales
UNION ALL
SELECT 'fct_daily_sales' AS relation, 'net_revenue' AS column_name, CAST(count(*) FILTER (WHERE net_revenue IS NULL) AS BIGINT) AS null_rows FROM fct_daily_sales
