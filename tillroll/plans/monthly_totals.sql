-- Revenue, summed daily buyers and spend per buyer per calendar month with sales.
WITH daily AS (
    SELECT create_date, COALESCE(SUM(unit_price), 0) AS amount, COUNT(DISTINCT customer_key) AS buyers
    FROM ods_sales_orders
    WHERE create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
    GROUP BY create_date
)
SELECT strftime(create_date, '%Y-%m') AS sales_month,
       CAST(SUM(amount) AS DOUBLE) AS sum_amount,
       CAST(SUM(buyers) AS BIGINT) AS sum_order,
       CASE WHEN SUM(buyers) = 0 THEN NULL ELSE CAST(SUM(amount) AS DOUBLE) / CAST(SUM(buyers) AS DOUBLE) END
           AS amount_div_order,
       COUNT(*) AS days_with_sales
FROM daily
GROUP BY 1
