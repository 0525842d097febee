WITH stg_customers AS (
    SELECT customer_id, name AS customer_name, lower(email) AS email, country,
           CAST(created_at AS TIMESTAMP) AS created_at
    FROM shop_customers
)
SELECT * FROM stg_customers
