WITH orders AS (
  SELECT order_id, customer_id, date_trunc('month', order_date::TIMESTAMP)::DATE AS order_month,
         CASE WHEN status = 'completed' THEN total_amount::DECIMAL(10, 2) END AS revenue
  FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
), cohorts AS (
  SELECT customer_id, min(order_month) AS cohort_month FROM orders GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), months AS (
  SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month FROM orders
)
SELECT cohort_month, date_diff('month', cohort_month, m.order_month)::INT AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT o.customer_id) AS active_customers,
       100.0 * count(DISTINCT o.customer_id) / any_value(cohort_size) AS retention_pct,
       coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS net_sales_revenue
FROM sizes
JOIN months m ON m.order_month >= cohort_month
LEFT JOIN (SELECT * FROM orders JOIN cohorts USING (customer_id)) o USING (cohort_month, order_month)
GROUP BY cohort_month, m.order_month
