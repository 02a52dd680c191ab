-- Each report day's revenue next to the revenue of the day exactly 365 days earlier.
WITH daily AS (
    SELECT create_date, CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
    FROM ods_sales_orders
    WHERE create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
    GROUP BY create_date
)
SELECT d.create_date, d.sum_amount, CAST(d.create_date - INTERVAL 365 DAY AS DATE) AS prior_date,
       p.sum_amount AS prior_amount,
       CASE WHEN p.sum_amount = 0 THEN NULL ELSE d.sum_amount / p.sum_amount - 1.0 END AS growth
FROM daily d LEFT JOIN daily p ON p.create_date = CAST(d.create_date - INTERVAL 365 DAY AS DATE)
