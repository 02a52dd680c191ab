-- The growth matrix of the stored report: per period, current totals over the
-- flagged rows against totals over the days 365 days earlier; rows amount,
-- order and avg; NULL where a divisor is 0.
WITH r AS (
    SELECT TRY_CAST(substr(create_date, 1, 10) AS DATE) AS day, sum_amount, sum_order,
           is_today, is_yesterday, is_current_month, is_current_quarter, is_current_year
    FROM dw_order_by_day
), flagged AS (
    SELECT p.period_name, r.day, r.sum_amount, r.sum_order
    FROM r, LATERAL (VALUES ('today', r.is_today), ('yesterday', r.is_yesterday), ('month', r.is_current_month),
                            ('quarter', r.is_current_quarter), ('year', r.is_current_year)) AS p(period_name, flag)
    WHERE p.flag = 1
), periods AS (
    SELECT * FROM (VALUES ('today'), ('yesterday'), ('month'), ('quarter'), ('year')) AS t(period_name)
), cur AS (
    SELECT period_name, SUM(sum_amount) AS a, SUM(sum_order) AS o FROM flagged GROUP BY period_name
), shifted AS (
    SELECT DISTINCT period_name, CAST(day - INTERVAL 365 DAY AS DATE) AS day FROM flagged WHERE day IS NOT NULL
), pri AS (
    SELECT s.period_name, SUM(r.sum_amount) AS a, SUM(r.sum_order) AS o
    FROM shifted s JOIN r ON r.day = s.day
    GROUP BY s.period_name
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
