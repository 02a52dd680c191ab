-- Order days before 2021-06-01 that received lines loaded after 2021-06-01 00:00:00.
SELECT create_date, COUNT(*) AS late_lines, CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS late_amount
FROM ods_sales_orders
WHERE loaded_at > TIMESTAMP '2021-06-01 00:00:00' AND create_date < DATE '2021-06-01'
GROUP BY create_date
