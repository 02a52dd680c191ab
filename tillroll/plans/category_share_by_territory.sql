-- Each category's share of its territory's revenue over the current month and
-- over the days 365 days earlier, over pairs of lines and register rows of
-- equal customer key.
WITH month AS (
    SELECT CAST(create_date AS DATE) AS day FROM dim_date_df WHERE is_current_month = 1
), periods AS (
    SELECT day, TRUE AS is_current FROM month
    UNION ALL
    SELECT CAST(day - INTERVAL 365 DAY AS DATE), FALSE FROM month
), pairs AS (
    SELECT r.chinese_territory, s.cplb_zw, p.is_current, s.unit_price
    FROM ods_sales_orders s
    JOIN periods p ON s.create_date = p.day
    JOIN ods_customer r ON s.customer_key IS NOT DISTINCT FROM r.customer_key
    WHERE s.cplb_zw IS NOT NULL AND r.chinese_territory IS NOT NULL
), totals AS (
    SELECT chinese_territory, cplb_zw,
           COALESCE(SUM(unit_price) FILTER (WHERE is_current), 0) AS amount,
           COALESCE(SUM(unit_price) FILTER (WHERE NOT is_current), 0) AS prior
    FROM pairs
    GROUP BY chinese_territory, cplb_zw
), shares AS (
    SELECT *,
           CAST(amount AS DOUBLE) / NULLIF(CAST(SUM(amount) OVER (PARTITION BY chinese_territory) AS DOUBLE), 0) AS revenue_share,
           CAST(prior AS DOUBLE) / NULLIF(CAST(SUM(prior) OVER (PARTITION BY chinese_territory) AS DOUBLE), 0) AS prior_revenue_share
    FROM totals
)
SELECT chinese_territory, cplb_zw,
       CAST(amount AS DOUBLE) AS sum_amount, revenue_share,
       CAST(prior AS DOUBLE) AS prior_sum_amount, prior_revenue_share,
       revenue_share - prior_revenue_share AS share_change
FROM shares
