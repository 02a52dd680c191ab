-- Per calendar day, daily revenue against the total revenue of the product and place summary.
WITH daily AS (
    SELECT create_date, COALESCE(SUM(unit_price), 0) AS amount
    FROM ods_sales_orders
    WHERE create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
    GROUP BY create_date
), summary AS (
    SELECT s.create_date, SUM(s.unit_price) AS amount
    FROM ods_sales_orders s
    JOIN ods_customer c ON s.customer_key IS NOT DISTINCT FROM c.customer_key
    WHERE s.english_product_name IS NOT NULL AND s.cpzl_zw IS NOT NULL AND s.cplb_zw IS NOT NULL
      AND c.chinese_territory IS NOT NULL AND c.chinese_province IS NOT NULL AND c.chinese_city IS NOT NULL
    GROUP BY s.create_date
)
SELECT d.create_date, CAST(d.amount AS DOUBLE) AS daily_amount,
       CAST(COALESCE(s.amount, 0) AS DOUBLE) AS summary_amount,
       CAST(d.amount - COALESCE(s.amount, 0) AS DOUBLE) AS amount_gap
FROM daily d LEFT JOIN summary s USING (create_date)
