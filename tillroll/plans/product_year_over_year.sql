-- Per product: current-month revenue, revenue over the days 365 days earlier,
-- growth, and the revenue rank within the category in each period.
WITH month AS (
    SELECT CAST(create_date AS DATE) AS day FROM dim_date_df WHERE is_current_month = 1
), periods AS (
    SELECT day, TRUE AS is_current FROM month
    UNION ALL
    SELECT CAST(day - INTERVAL 365 DAY AS DATE), FALSE FROM month
), totals AS (
    SELECT s.cplb_zw, s.english_product_name AS product_name,
           COALESCE(SUM(s.unit_price) FILTER (WHERE p.is_current), 0) AS amount,
           COALESCE(SUM(s.unit_price) FILTER (WHERE NOT p.is_current), 0) AS prior
    FROM ods_sales_orders s
    JOIN periods p ON s.create_date = p.day
    WHERE s.english_product_name IS NOT NULL AND s.cplb_zw IS NOT NULL
    GROUP BY s.cplb_zw, s.english_product_name
)
SELECT cplb_zw, product_name,
       CAST(amount AS DOUBLE) AS sum_amount,
       CAST(prior AS DOUBLE) AS prior_sum_amount,
       CAST(amount AS DOUBLE) / NULLIF(CAST(prior AS DOUBLE), 0) - 1 AS growth,
       CAST(ROW_NUMBER() OVER (PARTITION BY cplb_zw ORDER BY amount DESC, product_name ASC) AS INTEGER) AS product_rank,
       CAST(ROW_NUMBER() OVER (PARTITION BY cplb_zw ORDER BY prior DESC, product_name ASC) AS INTEGER) AS prior_product_rank
FROM totals
