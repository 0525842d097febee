WITH stg_orders AS (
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
fct_daily_sales AS (
    SELECT CAST(o.order_date AS DATE) AS order_day, i.category,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
           CAST(sum(i.quantity) AS BIGINT) AS items_sold,
           CAST(round(sum(i.subtotal), 2) AS DECIMAL(38, 2)) AS gross_revenue,
           CAST(round(sum(CASE WHEN o.status = 'completed' THEN i.subtotal ELSE 0 END), 2) AS DECIMAL(38, 2)) AS net_revenue
    FROM stg_orders o JOIN stg_order_items i ON o.order_id = i.order_id
    GROUP BY 1, 2
),
category_performance AS (
    SELECT category, CAST(sum(total_orders) AS BIGINT) AS orders, CAST(sum(items_sold) AS BIGINT) AS units_sold,
           CAST(sum(net_revenue) AS DECIMAL(38, 2)) AS net_revenue,
           CAST(sum(gross_revenue) AS DECIMAL(38, 2)) AS gross_revenue
    FROM fct_daily_sales GROUP BY category
),
totals AS (SELECT sum(net_revenue) AS grand, max(net_revenue) AS top FROM category_performance)
SELECT category, net_revenue, pct_of_total, ratio_to_top, CAST(floor(ratio_to_top * 25) AS BIGINT) AS bar_length
FROM (
    SELECT p.category, p.net_revenue,
           CASE WHEN t.grand > 0 THEN CAST(p.net_revenue * 100 AS DOUBLE) / CAST(t.grand AS DOUBLE) ELSE 0.0 END AS pct_of_total,
           CASE WHEN t.top > 0 THEN CAST(p.net_revenue AS DOUBLE) / CAST(t.top AS DOUBLE) ELSE 0.0 END AS ratio_to_top
    FROM category_performance p, totals t
) AS s
