-- Exact line revenue per order day.
SELECT create_date, CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
FROM ods_sales_orders
WHERE create_date IS NOT NULL
GROUP BY create_date
