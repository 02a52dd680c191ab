-- Pairs of products in one order, with the orders holding each and the lift.
WITH held AS (
  SELECT DISTINCT sales_order_key AS o, english_product_name AS p FROM ods_sales_orders
  WHERE english_product_name IS NOT NULL
),
orders AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.o IS NOT DISTINCT FROM b.o AND a.p < b.p GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
  orders_together::double * (SELECT count(DISTINCT o) FROM held) / (x.n::double * y.n) AS lift
FROM pairs JOIN orders x ON x.p = product_a JOIN orders y ON y.p = product_b
