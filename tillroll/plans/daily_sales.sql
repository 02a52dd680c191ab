-- Revenue, distinct buyers and revenue per buyer for every day with lines.
SELECT create_date,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount,
       COUNT(DISTINCT customer_key) AS sum_order,
       CASE WHEN COUNT(DISTINCT customer_key) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) / CAST(COUNT(DISTINCT customer_key) AS DOUBLE) END
           AS amount_div_order
FROM ods_sales_orders
WHERE create_date IS NOT NULL
GROUP BY create_date
