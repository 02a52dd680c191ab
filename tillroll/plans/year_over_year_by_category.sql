-- The growth matrix computed separately for each product category.
WITH days AS (
    SELECT d.cplb_zw AS g, d.create_date AS day, d.amount, d.buyers,
           c.is_today, c.is_yesterday, c.is_current_month, c.is_current_quarter, c.is_current_year
    FROM (SELECT cplb_zw, create_date, COALESCE(SUM(unit_price), 0) AS amount, COUNT(DISTINCT customer_key) AS buyers
          FROM ods_sales_orders WHERE create_date IS NOT NULL AND cplb_zw IS NOT NULL
          GROUP BY cplb_zw, create_date) d
    JOIN dim_date_df c ON d.create_date = CAST(c.create_date AS DATE)
), flagged AS (
    SELECT days.g, p.period_name, days.day, days.amount, days.buyers
    FROM days, LATERAL (VALUES ('today', days.is_today), ('yesterday', days.is_yesterday),
                               ('month', days.is_current_month), ('quarter', days.is_current_quarter),
                               ('year', days.is_current_year)) AS p(period_name, flag)
    WHERE p.flag = 1
), grid AS (
    SELECT g.g, p.period_name
    FROM (SELECT DISTINCT g FROM days) g,
         (VALUES ('today'), ('yesterday'), ('month'), ('quarter'), ('year')) AS p(period_name)
), cur AS (
    SELECT g, period_name, SUM(amount) AS a, SUM(buyers) AS o FROM flagged GROUP BY g, period_name
), pri AS (
    SELECT f.g, f.period_name, SUM(d.amount) AS a, SUM(d.buyers) AS o
    FROM flagged f JOIN days d ON d.g = f.g AND d.day = CAST(f.day - INTERVAL 365 DAY AS DATE)
    GROUP BY f.g, f.period_name
), t AS (
    SELECT grid.g, grid.period_name,
           CAST(COALESCE(cur.a, 0) AS DOUBLE) AS ca, CAST(COALESCE(cur.o, 0) AS DOUBLE) AS co,
           CAST(COALESCE(pri.a, 0) AS DOUBLE) AS pa, CAST(COALESCE(pri.o, 0) AS DOUBLE) AS po
    FROM grid LEFT JOIN cur USING (g, period_name) LEFT JOIN pri USING (g, period_name)
), rates AS (
    SELECT g, period_name,
           CASE WHEN pa = 0 THEN NULL ELSE ca / pa - 1.0 END AS amount_rate,
           CASE WHEN po = 0 THEN NULL ELSE co / po - 1.0 END AS order_rate,
           CASE WHEN co = 0 OR po = 0 OR pa = 0 THEN NULL ELSE (ca / co) / (pa / po) - 1.0 END AS avg_rate
    FROM t
), long AS (
    SELECT g, period_name, 'amount' AS flag, amount_rate AS rate FROM rates
    UNION ALL SELECT g, period_name, 'order', order_rate FROM rates
    UNION ALL SELECT g, period_name, 'avg', avg_rate FROM rates
)
SELECT g AS cplb_zw, flag,
       MAX(rate) FILTER (WHERE period_name = 'today') AS today_diff,
       MAX(rate) FILTER (WHERE period_name = 'yesterday') AS yesterday_diff,
       MAX(rate) FILTER (WHERE period_name = 'month') AS month_diff,
       MAX(rate) FILTER (WHERE period_name = 'quarter') AS quarter_diff,
       MAX(rate) FILTER (WHERE period_name = 'year') AS year_diff
FROM long
GROUP BY g, flag
