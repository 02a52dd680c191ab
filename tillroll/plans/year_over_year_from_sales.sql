-- The growth matrix from sales lines: report days are calendar days with lines
-- (exact revenue, distinct buyers, flags from the calendar); per period, totals
-- over flagged days against totals over those days moved back 365 days.
WITH days AS (
    SELECT d.create_date AS day, d.amount, d.buyers,
           c.is_today, c.is_yesterday, c.is_current_month, c.is_current_quarter, c.is_current_year
    FROM (SELECT create_date, COALESCE(SUM(unit_price), 0) AS amount, COUNT(DISTINCT customer_key) AS buyers
          FROM ods_sales_orders WHERE create_date IS NOT NULL GROUP BY create_date) d
    JOIN dim_date_df c ON d.create_date = CAST(c.create_date AS DATE)
), flagged AS (
    SELECT p.period_name, days.day, days.amount, days.buyers
    FROM days, LATERAL (VALUES ('today', days.is_today), ('yesterday', days.is_yesterday),
                               ('month', days.is_current_month), ('quarter', days.is_current_quarter),
                               ('year', days.is_current_year)) AS p(period_name, flag)
    WHERE p.flag = 1
), periods AS (
    SELECT * FROM (VALUES ('today'), ('yesterday'), ('month'), ('quarter'), ('year')) AS t(period_name)
), cur AS (
    SELECT period_name, SUM(amount) AS a, SUM(buyers) AS o FROM flagged GROUP BY period_name
), pri AS (
    SELECT f.period_name, SUM(d.amount) AS a, SUM(d.buyers) AS o
    FROM flagged f JOIN days d ON d.day = CAST(f.day - INTERVAL 365 DAY AS DATE)
    GROUP BY f.period_name
), t AS (
    SELECT p.period_name,
           CAST(COALESCE(cur.a, 0) AS DOUBLE) AS ca, CAST(COALESCE(cur.o, 0) AS DOUBLE) AS co,
           CAST(COALESCE(pri.a, 0) AS DOUBLE) AS pa, CAST(COALESCE(pri.o, 0) AS DOUBLE) AS po
    FROM periods p LEFT JOIN cur USING (period_name) LEFT JOIN pri USING (period_name)
), rates AS (
    SELECT period_name,
           CASE WHEN pa = 0 THEN NULL ELSE ca / pa - 1.0 END AS amount_rate,
           CASE WHEN po = 0 THEN NULL ELSE co / po - 1.0 END AS order_rate,
           CASE WHEN co = 0 OR po = 0 OR pa = 0 THEN NULL ELSE (ca / co) / (pa / po) - 1.0 END AS avg_rate
    FROM t
), long AS (
    SELECT period_name, 'amount' AS flag, amount_rate AS rate FROM rates
    UNION ALL SELECT period_name, 'order', order_rate FROM rates
    UNION ALL SELECT period_name, 'avg', avg_rate FROM rates
)
SELECT MAX(rate) FILTER (WHERE period_name = 'today') AS today_diff,
       MAX(rate) FILTER (WHERE period_name = 'yesterday') AS yesterday_diff,
       MAX(rate) FILTER (WHERE period_name = 'month') AS month_diff,
       MAX(rate) FILTER (WHERE period_name = 'quarter') AS quarter_diff,
       MAX(rate) FILTER (WHERE period_name = 'year') AS year_diff,
       flag
FROM long
GROUP BY flag
