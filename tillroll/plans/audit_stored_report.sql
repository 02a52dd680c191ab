-- Stored report rows next to the day's figures from the present lines.
WITH stored AS (
  SELECT TRY_CAST(substr(create_date, 1, 10) AS DATE) AS d, sum_amount, sum_order FROM dw_order_by_day
),
present AS (
  SELECT create_date AS d, coalesce(sum(unit_price), 0)::double AS amount, count(DISTINCT customer_key) AS buyers
  FROM ods_sales_orders WHERE create_date IN (SELECT create_date::date FROM dim_date_df) GROUP BY 1
)
SELECT coalesce(stored.d, present.d) AS create_date, sum_amount AS stored_amount, amount AS current_amount,
  sum_amount - amount AS amount_gap, sum_order AS stored_buyers, buyers AS current_buyers,
  sum_order - buyers AS buyers_gap
FROM stored FULL JOIN present ON stored.d = present.d
