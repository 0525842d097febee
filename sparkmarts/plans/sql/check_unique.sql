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
)
SELECT 'stg_customers' AS relation, customer_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders', order_id, count(*) FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_items', order_item_id, count(*) FROM stg_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', customer_id, count(*) FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
