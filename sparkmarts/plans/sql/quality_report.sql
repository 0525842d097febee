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
),
checks AS (
SELECT 'stg_customers' AS relation, 'unique_customer_id' AS check_name, (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'stg_orders' AS relation, 'unique_order_id' AS check_name, (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'stg_order_items' AS relation, 'unique_order_item_id' AS check_name, (SELECT count(*) FROM (SELECT order_item_id FROM stg_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'dim_customers' AS relation, 'unique_customer_id' AS check_name, (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) AS d) AS failures
UNION ALL
SELECT 'stg_customers', 'not_null_customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
UNION ALL
SELECT 'stg_customers', 'not_null_email', (SELECT count(*) FROM stg_customers WHERE email IS NULL)
UNION ALL
SELECT 'stg_customers', 'not_null_created_at', (SELECT count(*) FROM stg_customers WHERE created_at IS NULL)
UNION ALL
SELECT 'stg_orders', 'not_null_order_id', (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)
UNION ALL
SELECT 'stg_orders', 'not_null_customer_id', (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)
UNION ALL
SELECT 'stg_orders', 'not_null_status', (SELECT count(*) FROM stg_orders WHERE status IS NULL)
UNION ALL
SELECT 'stg_orders', 'not_null_order_date', (SELECT count(*) FROM stg_orders WHERE order_date IS NULL)
UNION ALL
SELECT 'stg_order_items', 'not_null_order_item_id', (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL)
UNION ALL
SELECT 'stg_order_items', 'not_null_order_id', (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL)
UNION ALL
SELECT 'stg_order_items', 'not_null_unit_price', (SELECT count(*) FROM stg_order_items WHERE unit_price IS NULL)
UNION ALL
SELECT 'stg_order_items', 'not_null_quantity', (SELECT count(*) FROM stg_order_items WHERE quantity IS NULL)
UNION ALL
SELECT 'dim_customers', 'not_null_customer_id', (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)
UNION ALL
SELECT 'dim_customers', 'not_null_total_orders', (SELECT count(*) FROM dim_customers WHERE total_orders IS NULL)
UNION ALL
SELECT 'dim_customers', 'not_null_lifetime_spend', (SELECT count(*) FROM dim_customers WHERE lifetime_spend IS NULL)
UNION ALL
SELECT 'fct_daily_sales', 'not_null_order_day', (SELECT count(*) FROM fct_daily_sales WHERE order_day IS NULL)
UNION ALL
SELECT 'fct_daily_sales', 'not_null_category', (SELECT count(*) FROM fct_daily_sales WHERE category IS NULL)
UNION ALL
SELECT 'fct_daily_sales', 'not_null_total_orders', (SELECT count(*) FROM fct_daily_sales WHERE total_orders IS NULL)
UNION ALL
SELECT 'fct_daily_sales', 'not_null_gross_revenue', (SELECT count(*) FROM fct_daily_sales WHERE gross_revenue IS NULL)
UNION ALL
SELECT 'fct_daily_sales', 'not_null_net_revenue', (SELECT count(*) FROM fct_daily_sales WHERE net_revenue IS NULL)
UNION ALL
SELECT 'stg_orders', 'relationships_customer_id', (SELECT count(*) FROM stg_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id))
UNION ALL
SELECT 'stg_order_items', 'relationships_order_id', (SELECT count(*) FROM stg_order_items i WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id))
UNION ALL
SELECT 'stg_orders', 'accepted_values_status', (SELECT count(*) FROM stg_orders WHERE status IS NOT NULL AND status NOT IN ('completed', 'returned', 'cancelled'))
UNION ALL
SELECT 'stg_orders', 'no_future_orders', (SELECT count(*) FROM stg_orders WHERE order_date > TIMESTAMP '2026-07-01 00:00:00' + INTERVAL 1 HOUR)
UNION ALL
SELECT 'stg_order_items', 'positive_item_amounts', (SELECT count(*) FROM stg_order_items WHERE unit_price <= 0 OR subtotal <= 0 OR quantity <= 0)
UNION ALL
SELECT 'fct_daily_sales', 'net_le_gross', (SELECT count(*) FROM fct_daily_sales WHERE net_revenue > gross_revenue)
)
SELECT relation, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
