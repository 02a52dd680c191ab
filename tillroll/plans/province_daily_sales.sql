-- Revenue and distinct buyers per calendar day and province over line and register pairs.
SELECT s.create_date, c.chinese_province, coalesce(sum(s.unit_price), 0)::double AS sum_amount,
  count(DISTINCT s.customer_key) AS sum_order
FROM ods_sales_orders s JOIN ods_customer c ON s.customer_key IS NOT DISTINCT FROM c.customer_key
WHERE c.chinese_province IS NOT NULL AND s.create_date IN (SELECT create_date::date FROM dim_date_df)
GROUP BY 1, 2
