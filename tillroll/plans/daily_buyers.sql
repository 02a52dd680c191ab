-- Distinct non-null buyers per order day.
SELECT create_date, COUNT(DISTINCT customer_key) AS sum_order
FROM ods_sales_orders
WHERE create_date IS NOT NULL
GROUP BY create_date
