WITH baskets AS (
  SELECT order_id, list_distinct(list(product_id)) AS products FROM shop_order_lines GROUP BY order_id
), sold AS (
  SELECT product, count(*) AS orders FROM (SELECT unnest(products) AS product FROM baskets) GROUP BY product
), pairs AS (
  SELECT product_a, product_b, count(*) AS orders_together
  FROM (SELECT products, unnest(products) AS product_a FROM baskets), unnest(products) p(product_b)
  WHERE product_a < product_b GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(*) FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN sold a ON a.product = product_a JOIN sold b ON b.product = product_b
