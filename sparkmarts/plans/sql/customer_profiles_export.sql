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
SELECT customer_id, customer_name, email, country, CAST(registered_at AS VARCHAR) AS registered_at,
       total_orders, COALESCE(CAST(lifetime_spend AS DOUBLE), 0.0) AS lifetime_spend,
       CAST(first_order_date AS VARCHAR) AS first_order_date,
       CAST(most_recent_order_date AS VARCHAR) AS most_recent_order_date,
       '2026-07-01 00:00:00' AS synced_at
FROM dim_customers
