-- Stored report rows flagged as the current quarter, every stored copy, the day
-- read from the first ten characters of the date text.
SELECT TRY_CAST(substr(create_date, 1, 10) AS DATE) AS create_date,
       sum_amount, sum_order, amount_div_order, sum_amount_goal, sum_order_goal,
       is_current_year, is_last_year, is_yesterday, is_today, is_current_month, is_current_quarter, amount_diff
FROM dw_order_by_day
WHERE is_current_quarter = 1
