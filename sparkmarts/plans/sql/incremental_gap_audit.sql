WITH stg_orders_landed AS (
    SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP) AS order_date, status,
           CAST(total_amount AS DECIMAL(10, 2)) AS total_amount, landed_at
    FROM shop_orders
),
cutoffs AS (
    SELECT k, CAST(c AS TIMESTAMP) AS cutoff
    FROM (SELECT unnest(generate_series(1, 19)) AS k,
                 unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-08-01', INTERVAL 1 MONTH)) AS c)
),
visible AS (
    SELECT c.k, s.*
    FROM cutoffs c JOIN stg_orders_landed s ON s.landed_at < c.cutoff
    QUALIFY row_number() OVER (PARTITION BY c.k, s.order_id ORDER BY s.landed_at DESC) = 1
),
marks AS (
    SELECT c.k, max(max(v.order_date)) OVER (ORDER BY c.k) AS mark_after
    FROM cutoffs c LEFT JOIN visible v ON v.k = c.k GROUP BY c.k
),
picked AS (
    SELECT v.* FROM visible v LEFT JOIN marks m ON m.k = v.k - 1
    WHERE v.k = 1 OR m.mark_after IS NULL OR v.order_date > m.mark_after
),
replayed AS (
    SELECT order_id, customer_id, order_date, status, total_amount FROM picked
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY k DESC) = 1
),
latest_landing AS (
    SELECT order_id, customer_id, order_date, status, total_amount, landed_at
    FROM stg_orders_landed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
)
SELECT f.order_id,
       CASE WHEN i.order_id IS NULL THEN 'missing' ELSE 'stale' END AS gap,
       f.status AS status_full, i.status AS status_incremental
FROM latest_landing f LEFT JOIN replayed i ON f.order_id = i.order_id
WHERE i.order_id IS NULL
   OR f.customer_id IS DISTINCT FROM i.customer_id OR f.order_date IS DISTINCT FROM i.order_date
   OR f.status IS DISTINCT FROM i.status OR f.total_amount IS DISTINCT FROM i.total_amount
