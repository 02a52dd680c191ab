-- Per month and territory: buyers of the month and those who bought again the
-- next month; NULL where the calendar ends before that month does.
WITH active AS (
    SELECT DISTINCT s.customer_key, CAST(date_trunc('month', s.create_date) AS DATE) AS sales_month
    FROM ods_sales_orders s
    WHERE s.customer_key IS NOT NULL
      AND s.create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
), places AS (
    SELECT DISTINCT customer_key, chinese_territory
    FROM ods_customer
    WHERE customer_key IS NOT NULL AND chinese_territory IS NOT NULL
)
SELECT a.sales_month, p.chinese_territory,
       COUNT(*) AS buyers,
       CASE WHEN known THEN COUNT(n.customer_key) END AS retained_buyers,
       CASE WHEN known THEN CAST(COUNT(n.customer_key) AS DOUBLE) / COUNT(*) END AS retention_rate
FROM (SELECT *, last_day(CAST(sales_month + INTERVAL 1 MONTH AS DATE)) <= (SELECT MAX(CAST(create_date AS DATE)) FROM dim_date_df) AS known
      FROM active) a
JOIN places p ON a.customer_key = p.customer_key
LEFT JOIN active n ON n.customer_key = a.customer_key
                  AND n.sales_month = CAST(a.sales_month + INTERVAL 1 MONTH AS DATE)
GROUP BY a.sales_month, p.chinese_territory, known
