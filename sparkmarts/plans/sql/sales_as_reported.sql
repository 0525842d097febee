WITH months AS (
  SELECT DISTINCT date_trunc('month', order_date::TIMESTAMP)::DATE AS order_month FROM shop_orders
), reports AS (
  SELECT order_month, r.day::DATE AS reported_on
  FROM months, generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) r(day)
  WHERE r.day > order_month
), known AS (
  SELECT d.reported_on, order_id, date_trunc('month', order_date::TIMESTAMP)::DATE AS order_month, status,
         total_amount::DECIMAL(10, 2) AS total_amount
  FROM (SELECT DISTINCT reported_on FROM reports) d
  JOIN shop_orders ON landed_at < d.reported_on::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY d.reported_on, order_id ORDER BY landed_at DESC) = 1
), sums AS (
  SELECT r.order_month, r.reported_on, count(order_id) AS total_orders,
         coalesce(sum(total_amount) FILTER (status = 'completed'), 0)::DECIMAL(38, 2) AS net_sales_revenue
  FROM reports r LEFT JOIN known USING (order_month, reported_on)
  GROUP BY ALL
)
SELECT *, net_sales_revenue - lag(net_sales_revenue) OVER (PARTITION BY order_month ORDER BY reported_on) AS revenue_change
FROM sums
