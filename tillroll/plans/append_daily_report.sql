-- The stored report after one append: every stored row unchanged, then every
-- row of the freshly built daily report with its day as yyyy-MM-dd text.
WITH daily AS (
    SELECT create_date,
           CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount,
           COUNT(DISTINCT customer_key) AS sum_order
    FROM ods_sales_orders
    WHERE create_date IS NOT NULL
    GROUP BY create_date
), report AS (
    SELECT d.create_date, d.sum_amount, d.sum_order,
           CASE WHEN d.sum_order = 0 THEN NULL ELSE d.sum_amount / CAST(d.sum_order AS DOUBLE) END AS amount_div_order,
           d.sum_amount * (CAST(0.85 AS DOUBLE) + CAST(0.25 AS DOUBLE)
               * CAST(('0x' || substr(md5('42|amount|' || strftime(d.create_date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE)
               / CAST(4294967296.0 AS DOUBLE)) AS sum_amount_goal,
           CAST(d.sum_order AS DOUBLE) * (CAST(0.85 AS DOUBLE) + CAST(0.25 AS DOUBLE)
               * CAST(('0x' || substr(md5('42|order|' || strftime(d.create_date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE)
               / CAST(4294967296.0 AS DOUBLE)) AS sum_order_goal,
           c.is_current_year, c.is_last_year, c.is_yesterday, c.is_today, c.is_current_month, c.is_current_quarter,
           LAG(d.sum_amount) OVER (ORDER BY d.create_date) AS previous
    FROM daily d JOIN dim_date_df c ON d.create_date = CAST(c.create_date AS DATE)
)
SELECT create_date, sum_amount, sum_order, amount_div_order, sum_amount_goal, sum_order_goal,
       is_current_year, is_last_year, is_yesterday, is_today, is_current_month, is_current_quarter, amount_diff
FROM dw_order_by_day
UNION ALL
SELECT strftime(create_date, '%Y-%m-%d'), sum_amount, sum_order, amount_div_order, sum_amount_goal, sum_order_goal,
       is_current_year, is_last_year, is_yesterday, is_today, is_current_month, is_current_quarter,
       CASE WHEN previous IS NULL THEN 0.0
            WHEN previous = 0 AND sum_amount = 0 THEN 0.0
            WHEN previous = 0 THEN NULL
            ELSE sum_amount / previous - 1.0 END
FROM report
