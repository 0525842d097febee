WITH stg_order_items AS (
    SELECT order_item_id, order_id, product_id, product_name, category,
           CAST(unit_price AS DECIMAL(10, 2)) AS unit_price, quantity,
           CAST(subtotal AS DECIMAL(10, 2)) AS subtotal
    FROM shop_order_lines
)
SELECT * FROM stg_order_items WHERE unit_price <= 0 OR subtotal <= 0 OR quantity <= 0
