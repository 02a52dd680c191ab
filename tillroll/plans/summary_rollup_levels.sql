-- The product and place summary at each level of the day > category >
-- subcategory > product > territory > province > city hierarchy, distinct
-- orders and buyers recounted per level over the summary's line and register pairs.
WITH pairs AS (
    SELECT s.create_date, s.english_product_name AS product_name, s.cpzl_zw, s.cplb_zw,
           c.chinese_territory, c.chinese_province, c.chinese_city,
           s.sales_order_key, s.customer_key, s.unit_price
    FROM ods_sales_orders s
    JOIN ods_customer c ON s.customer_key IS NOT DISTINCT FROM c.customer_key
    WHERE s.create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
      AND s.english_product_name IS NOT NULL AND s.cpzl_zw IS NOT NULL AND s.cplb_zw IS NOT NULL
      AND c.chinese_territory IS NOT NULL AND c.chinese_province IS NOT NULL AND c.chinese_city IS NOT NULL
)
SELECT 1 AS rollup_level, create_date, NULL AS cplb_zw, NULL AS cpzl_zw, NULL AS product_name, NULL AS chinese_territory, NULL AS chinese_province, NULL AS chinese_city,
       COUNT(DISTINCT sales_order_key) AS order_num, COUNT(DISTINCT customer_key) AS customer_num,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
FROM pairs GROUP BY create_date
UNION ALL
SELECT 2 AS rollup_level, create_date, cplb_zw, NULL AS cpzl_zw, NULL AS product_name, NULL AS chinese_territory, NULL AS chinese_province, NULL AS chinese_city,
       COUNT(DISTINCT sales_order_key) AS order_num, COUNT(DISTINCT customer_key) AS customer_num,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
FROM pairs GROUP BY create_date, cplb_zw
UNION ALL
SELECT 3 AS rollup_level, create_date, cplb_zw, cpzl_zw, NULL AS product_name, NULL AS chinese_territory, NULL AS chinese_province, NULL AS chinese_city,
       COUNT(DISTINCT sales_order_key) AS order_num, COUNT(DISTINCT customer_key) AS customer_num,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
FROM pairs GROUP BY create_date, cplb_zw, cpzl_zw
UNION ALL
SELECT 4 AS rollup_level, create_date, cplb_zw, cpzl_zw, product_name, NULL AS chinese_territory, NULL AS chinese_province, NULL AS chinese_city,
       COUNT(DISTINCT sales_order_key) AS order_num, COUNT(DISTINCT customer_key) AS customer_num,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
FROM pairs GROUP BY create_date, cplb_zw, cpzl_zw, product_name
UNION ALL
SELECT 5 AS rollup_level, create_date, cplb_zw, cpzl_zw, product_name, chinese_territory, NULL AS chinese_province, NULL AS chinese_city,
       COUNT(DISTINCT sales_order_key) AS order_num, COUNT(DISTINCT customer_key) AS customer_num,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
FROM pairs GROUP BY create_date, cplb_zw, cpzl_zw, product_name, chinese_territory
UNION ALL
SELECT 6 AS rollup_level, create_date, cplb_zw, cpzl_zw, product_name, chinese_territory, chinese_province, NULL AS chinese_city,
       COUNT(DISTINCT sales_order_key) AS order_num, COUNT(DISTINCT customer_key) AS customer_num,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
FROM pairs GROUP BY create_date, cplb_zw, cpzl_zw, product_name, chinese_territory, chinese_province
UNION ALL
SELECT 7 AS rollup_level, create_date, cplb_zw, cpzl_zw, product_name, chinese_territory, chinese_province, chinese_city,
       COUNT(DISTINCT sales_order_key) AS order_num, COUNT(DISTINCT customer_key) AS customer_num,
       CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
FROM pairs GROUP BY create_date, cplb_zw, cpzl_zw, product_name, chinese_territory, chinese_province, chinese_city
