-- Daily sales of calendar days only, with the six period flags.
WITH daily AS (
    SELECT create_date,
           CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount,
           COUNT(DISTINCT customer_key) AS sum_order
    FROM ods_sales_orders
    WHERE create_date IS NOT NULL
    GROUP BY create_date
)
SELECT d.create_date, d.sum_amount, d.sum_order,
       CASE WHEN d.sum_order = 0 THEN NULL ELSE d.sum_amount / CAST(d.sum_order AS DOUBLE) END AS amount_div_order,
       c.is_current_year, c.is_last_year, c.is_yesterday, c.is_today, c.is_current_month, c.is_current_quarter
FROM daily d JOIN dim_date_df c ON d.create_date = CAST(c.create_date AS DATE)
