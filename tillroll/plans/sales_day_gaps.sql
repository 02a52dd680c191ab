-- Each calendar day with sales, the previous day with sales and the days between.
WITH days AS (
    SELECT DISTINCT create_date FROM ods_sales_orders
    WHERE create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
), lagged AS (
    SELECT create_date, LAG(create_date) OVER (ORDER BY create_date) AS previous_date FROM days
)
SELECT create_date, previous_date, CAST(create_date - previous_date AS INTEGER) AS days_since_previous
FROM lagged
