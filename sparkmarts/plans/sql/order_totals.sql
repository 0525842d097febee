SELECT order_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(round(CAST(unit_price AS DECIMAL(10, 2)) * quantity, 2)) AS DECIMAL(38, 2)) AS computed_total
FROM (SELECT DISTINCT order_item_id, order_id, unit_price, quantity FROM shop_order_lines) AS l
GROUP BY order_id
