WITH runs AS (
  SELECT t, t = TIMESTAMP '2026-09-01' AS is_last
  FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) r(t)
), facts AS (
  SELECT t, order_date::TIMESTAMP::DATE AS order_day, category, count(DISTINCT order_id) AS total_orders,
         sum(quantity)::BIGINT AS items_sold, sum(subtotal::DECIMAL(10, 2))::DECIMAL(38, 2) AS gross_revenue,
         sum(CASE WHEN status = 'completed' THEN subtotal::DECIMAL(10, 2) ELSE 0 END)::DECIMAL(38, 2) AS net_revenue
  FROM runs JOIN shop_orders ON landed_at < t OR is_last JOIN shop_order_lines USING (order_id)
  GROUP BY ALL
), compared AS (
  SELECT *, row(total_orders, items_sold, gross_revenue, net_revenue) AS figures,
         lag(figures) OVER (PARTITION BY order_day, category ORDER BY t) AS figures_before
  FROM facts
)
SELECT order_day, category, total_orders, items_sold, gross_revenue, net_revenue,
       max(t) FILTER (figures IS DISTINCT FROM figures_before) OVER (PARTITION BY order_day, category) AS changed_at
FROM compared
QUALIFY t = TIMESTAMP '2026-09-01'
