-- The stored report with exact repeats kept once (NULL equal to NULL).
SELECT DISTINCT TRY_CAST(substr(create_date, 1, 10) AS DATE) AS create_date,
       sum_amount, sum_order, amount_div_order, sum_amount_goal, sum_order_goal,
       is_current_year, is_last_year, is_yesterday, is_today, is_current_month, is_current_quarter, amount_diff
FROM dw_order_by_day
