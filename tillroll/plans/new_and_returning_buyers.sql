-- Per calendar day with sales: revenue, buyers, first-time buyers (first order
-- day over all dated lines), returning buyers and first-time buyers' revenue.
WITH dated AS (
    SELECT customer_key, create_date, unit_price FROM ods_sales_orders WHERE create_date IS NOT NULL
), firsts AS (
    SELECT customer_key, MIN(create_date) AS first_day
    FROM dated WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT d.create_date,
       CAST(COALESCE(SUM(d.unit_price), 0) AS DOUBLE) AS sum_amount,
       COUNT(DISTINCT d.customer_key) AS buyers,
       COUNT(DISTINCT d.customer_key) FILTER (WHERE f.first_day = d.create_date) AS new_buyers,
       COUNT(DISTINCT d.customer_key) - COUNT(DISTINCT d.customer_key) FILTER (WHERE f.first_day = d.create_date)
           AS returning_buyers,
       CAST(COALESCE(SUM(d.unit_price) FILTER (WHERE f.first_day = d.create_date), 0) AS DOUBLE) AS new_buyer_amount
FROM dated d
LEFT JOIN firsts f ON d.customer_key = f.customer_key
WHERE d.create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
GROUP BY d.create_date
