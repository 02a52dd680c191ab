-- Actual revenue and buyers against their goals in each reporting period.
WITH days AS (
    SELECT d.create_date, d.amount, d.buyers,
           d.amount * (CAST(0.85 AS DOUBLE) + CAST(0.25 AS DOUBLE)
               * CAST(('0x' || substr(md5('42|amount|' || strftime(d.create_date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE)
               / CAST(4294967296.0 AS DOUBLE)) AS amount_goal,
           CAST(d.buyers AS DOUBLE) * (CAST(0.85 AS DOUBLE) + CAST(0.25 AS DOUBLE)
               * CAST(('0x' || substr(md5('42|order|' || strftime(d.create_date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE)
               / CAST(4294967296.0 AS DOUBLE)) AS buyers_goal,
           c.is_today, c.is_yesterday, c.is_current_month, c.is_current_quarter, c.is_current_year
    FROM (SELECT create_date, CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS amount,
                 COUNT(DISTINCT customer_key) AS buyers
          FROM ods_sales_orders WHERE create_date IS NOT NULL GROUP BY create_date) d
    JOIN dim_date_df c ON d.create_date = CAST(c.create_date AS DATE)
), totals AS (
    SELECT p.period_name,
           COALESCE(SUM(days.amount) FILTER (WHERE p.flag = 1), 0) AS amount,
           COALESCE(SUM(days.amount_goal) FILTER (WHERE p.flag = 1), 0) AS amount_goal,
           CAST(COALESCE(SUM(days.buyers) FILTER (WHERE p.flag = 1), 0) AS BIGINT) AS buyers,
           COALESCE(SUM(days.buyers_goal) FILTER (WHERE p.flag = 1), 0) AS buyers_goal
    FROM days, LATERAL (VALUES ('today', days.is_today), ('yesterday', days.is_yesterday),
                               ('month', days.is_current_month), ('quarter', days.is_current_quarter),
                               ('year', days.is_current_year)) AS p(period_name, flag)
    GROUP BY p.period_name
)
SELECT period_name, amount, amount_goal,
       CASE WHEN amount_goal = 0 THEN NULL ELSE amount / amount_goal END AS amount_attainment,
       buyers, buyers_goal,
       CASE WHEN buyers_goal = 0 THEN NULL ELSE CAST(buyers AS DOUBLE) / buyers_goal END AS buyers_attainment
FROM totals
