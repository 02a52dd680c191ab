-- Per order day, lines by days between the order day and the day they were loaded.
WITH d AS (
    SELECT create_date, date_diff('day', create_date, CAST(loaded_at AS DATE)) AS delay
    FROM ods_sales_orders
    WHERE create_date IS NOT NULL
)
SELECT create_date,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE delay < 0) AS early,
       COUNT(*) FILTER (WHERE delay = 0) AS same_day,
       COUNT(*) FILTER (WHERE delay = 1) AS next_day,
       COUNT(*) FILTER (WHERE delay BETWEEN 2 AND 7) AS within_week,
       COUNT(*) FILTER (WHERE delay BETWEEN 8 AND 60) AS within_two_months,
       COUNT(*) FILTER (WHERE delay > 60) AS later,
       MAX(delay) AS max_delay_days
FROM d
GROUP BY create_date
