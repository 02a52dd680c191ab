-- Days between buyers' consecutive order days, in bands per listed territory.
WITH bought AS (
  SELECT DISTINCT customer_key, create_date FROM ods_sales_orders
  WHERE customer_key IS NOT NULL AND create_date IS NOT NULL
),
intervals AS (
  SELECT customer_key,
    date_diff('day', lag(create_date) OVER (PARTITION BY customer_key ORDER BY create_date), create_date) AS days
  FROM bought
),
places AS (SELECT DISTINCT customer_key, chinese_territory FROM ods_customer WHERE chinese_territory IS NOT NULL)
SELECT chinese_territory,
  count(*) FILTER (days = 1) AS days_1,
  count(*) FILTER (days BETWEEN 2 AND 7) AS days_2_to_7,
  count(*) FILTER (days BETWEEN 8 AND 30) AS days_8_to_30,
  count(*) FILTER (days BETWEEN 31 AND 90) AS days_31_to_90,
  count(*) FILTER (days > 90) AS days_over_90
FROM intervals JOIN places USING (customer_key) WHERE days IS NOT NULL GROUP BY chinese_territory
