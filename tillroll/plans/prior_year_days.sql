-- Stored rows whose day is a current-month day moved back exactly 365 days.
WITH r AS (
    SELECT TRY_CAST(substr(create_date, 1, 10) AS DATE) AS day, * EXCLUDE (create_date) FROM dw_order_by_day
)
SELECT day AS create_date, sum_amount, sum_order, amount_div_order, sum_amount_goal, sum_order_goal,
       is_current_year, is_last_year, is_yesterday, is_today, is_current_month, is_current_quarter, amount_diff
FROM r
WHERE day IN (SELECT CAST(day - INTERVAL 365 DAY AS DATE) FROM r WHERE is_current_month = 1 AND day IS NOT NULL)
