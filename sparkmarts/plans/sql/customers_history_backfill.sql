WITH extract_rows AS (
    SELECT DISTINCT customer_id, customer_name, lower(email) AS email, country,
           CAST(created_at AS TIMESTAMP) AS created_at, extracted_at
    FROM customer_extracts
    
),
compared AS (
    SELECT *,
           lag(customer_name) OVER w AS prev_name, lag(email) OVER w AS prev_email,
           lag(country) OVER w AS prev_country, row_number() OVER w AS seq
    FROM extract_rows
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
),
opened AS (
    SELECT * FROM compared
    WHERE seq = 1 OR prev_name IS DISTINCT FROM customer_name
       OR prev_email IS DISTINCT FROM email OR prev_country IS DISTINCT FROM country
),
customers_snapshot AS (
    SELECT customer_id, customer_name, email, country, created_at,
           extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
    FROM opened
)
SELECT * FROM customers_snapshot
