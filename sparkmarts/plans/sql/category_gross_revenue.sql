WITH stg_order_items AS (
    SELECT order_item_id, order_id, product_id, product_name, category,
           CAST(unit_price AS DECIMAL(10, 2)) AS unit_price, quantity,
           CAST(subtotal AS DECIMAL(10, 2)) AS subtotal
    FROM shop_order_lines
)
SELECT category, CAST(round(sum(subtotal), 2) AS DECIMAL(38, 2)) AS gross_revenue FROM stg_order_items GROUP BY category
