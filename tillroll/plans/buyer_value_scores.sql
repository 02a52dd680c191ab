-- Buyers scored by the share of buyers strictly worse in each measure.
WITH totals AS (
  SELECT customer_key, date_diff('day', max(create_date), DATE '2021-06-15') AS days_since_order,
    count(DISTINCT sales_order_key) AS order_num, coalesce(sum(unit_price), 0) AS amount
  FROM ods_sales_orders
  WHERE customer_key IS NOT NULL AND create_date IN (SELECT create_date::date FROM dim_date_df)
  GROUP BY customer_key
)
SELECT customer_key, days_since_order, order_num, amount::double AS sum_amount,
  1 + 5 * (rank() OVER (ORDER BY days_since_order DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY order_num) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS amount_score
FROM totals
