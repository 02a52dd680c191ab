-- Distinct buyers per calendar day and over the 7 and 30 days ending with it.
WITH days AS (SELECT DISTINCT create_date::date AS d FROM dim_date_df),
bought AS (
  SELECT DISTINCT create_date AS d, customer_key AS k FROM ods_sales_orders
  WHERE customer_key IS NOT NULL AND create_date IN (SELECT d FROM days)
)
SELECT days.d AS create_date,
  count(DISTINCT CASE WHEN bought.d = days.d THEN k END) AS buyers_1d,
  count(DISTINCT CASE WHEN bought.d > days.d - 7 THEN k END) AS buyers_7d,
  count(DISTINCT k) AS buyers_30d
FROM days LEFT JOIN bought ON bought.d BETWEEN days.d - 29 AND days.d
GROUP BY days.d
