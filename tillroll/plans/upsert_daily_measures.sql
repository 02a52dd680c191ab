-- The daily measures after merging 2021-05-01 up to, not including, 2021-06-16:
-- stored rows outside the range as stored, fresh daily sales inside it.
SELECT TRY_CAST(substr(create_date, 1, 10) AS DATE) AS create_date, sum_amount, sum_order, amount_div_order
FROM dw_order_by_day
WHERE NOT (TRY_CAST(substr(create_date, 1, 10) AS DATE) >= DATE '2021-05-01'
           AND TRY_CAST(substr(create_date, 1, 10) AS DATE) < DATE '2021-06-16')
   OR TRY_CAST(substr(create_date, 1, 10) AS DATE) IS NULL
UNION ALL
SELECT create_date,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE),
       COUNT(DISTINCT customer_key),
       CASE WHEN COUNT(DISTINCT customer_key) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) / CAST(COUNT(DISTINCT customer_key) AS DOUBLE) END
FROM ods_sales_orders
WHERE create_date >= DATE '2021-05-01' AND create_date < DATE '2021-06-16'
GROUP BY create_date
