-- Daily sales with goals: each actual times 0.85 + 0.25 * h / 2^32, h the first
-- eight hex digits of MD5('42|measure|yyyy-MM-dd').
WITH daily AS (
    SELECT create_date,
           CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount,
           COUNT(DISTINCT customer_key) AS sum_order
    FROM ods_sales_orders
    WHERE create_date IS NOT NULL
    GROUP BY create_date
)
SELECT create_date, sum_amount, sum_order,
       CASE WHEN sum_order = 0 THEN NULL ELSE sum_amount / CAST(sum_order AS DOUBLE) END AS amount_div_order,
       sum_amount * (CAST(0.85 AS DOUBLE) + CAST(0.25 AS DOUBLE)
           * CAST(('0x' || substr(md5('42|amount|' || strftime(create_date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE)
           / CAST(4294967296.0 AS DOUBLE)) AS sum_amount_goal,
       CAST(sum_order AS DOUBLE) * (CAST(0.85 AS DOUBLE) + CAST(0.25 AS DOUBLE)
           * CAST(('0x' || substr(md5('42|order|' || strftime(create_date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE)
           / CAST(4294967296.0 AS DOUBLE)) AS sum_order_goal
FROM daily
