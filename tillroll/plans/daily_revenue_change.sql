-- Revenue of each calendar day with lines and its change on the previous such day.
WITH daily AS (
    SELECT s.create_date, CAST(COALESCE(SUM(s.unit_price), 0) AS DOUBLE) AS sum_amount
    FROM ods_sales_orders s
    WHERE s.create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
    GROUP BY s.create_date
), lagged AS (
    SELECT create_date, sum_amount, LAG(sum_amount) OVER (ORDER BY create_date) AS previous FROM daily
)
SELECT create_date, sum_amount,
       CASE WHEN previous IS NULL THEN 0.0
            WHEN previous = 0 AND sum_amount = 0 THEN 0.0
            WHEN previous = 0 THEN NULL
            ELSE sum_amount / previous - 1.0 END AS amount_diff
FROM lagged
