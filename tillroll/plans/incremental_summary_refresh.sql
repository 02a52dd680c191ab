-- The product and place summary of the days with lines loaded after
-- 2021-06-01 00:00:00, over all lines of those days: every line
-- pairs with every register row of its key (NULL matching NULL); pairs with a
-- NULL key value are dropped; flags come from the calendar.
WITH pairs AS (
    SELECT s.create_date, s.english_product_name AS product_name, s.cpzl_zw, s.cplb_zw,
           c.chinese_territory, c.chinese_province, c.chinese_city,
           s.sales_order_key, s.customer_key, s.unit_price
    FROM ods_sales_orders s
    LEFT JOIN ods_customer c ON s.customer_key IS NOT DISTINCT FROM c.customer_key
)
SELECT p.create_date, p.product_name, p.cpzl_zw, p.cplb_zw, p.chinese_territory, p.chinese_province, p.chinese_city,
       COUNT(DISTINCT p.sales_order_key) AS order_num,
       COUNT(DISTINCT p.customer_key) AS customer_num,
       CAST(COALESCE(SUM(p.unit_price), 0) AS DOUBLE) AS sum_amount,
       c.is_current_year, c.is_last_year, c.is_yesterday, c.is_today, c.is_current_month, c.is_current_quarter
FROM pairs p JOIN dim_date_df c ON p.create_date = CAST(c.create_date AS DATE)
WHERE p.create_date IN (SELECT create_date FROM ods_sales_orders WHERE loaded_at > TIMESTAMP '2021-06-01 00:00:00')
  AND p.product_name IS NOT NULL AND p.cpzl_zw IS NOT NULL AND p.cplb_zw IS NOT NULL
  AND p.chinese_territory IS NOT NULL AND p.chinese_province IS NOT NULL AND p.chinese_city IS NOT NULL
GROUP BY p.create_date, p.product_name, p.cpzl_zw, p.cplb_zw, p.chinese_territory, p.chinese_province, p.chinese_city,
         c.is_current_year, c.is_last_year, c.is_yesterday, c.is_today, c.is_current_month, c.is_current_quarter
