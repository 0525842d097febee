WITH orders AS (
  SELECT customer_id, order_date::TIMESTAMP AS order_date, status, total_amount::DECIMAL(10, 2) AS total_amount
  FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
), buyers AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS completed_orders,
         coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS lifetime_spend
  FROM orders WHERE status = 'completed' GROUP BY customer_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY completed_orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY lifetime_spend) - 1) // count(*) OVER () AS spend_score
FROM buyers
