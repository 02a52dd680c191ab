-- Per period, stored revenue and buyers next to their totals over the days
-- exactly 365 days before the period's days (a set of days, every stored copy counted).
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
    SELECT period_name, SUM(sum_amount) AS amount, SUM(sum_order) AS buyers FROM flagged GROUP BY period_name
), shifted AS (
    SELECT DISTINCT period_name, CAST(day - INTERVAL 365 DAY AS DATE) AS day FROM flagged WHERE day IS NOT NULL
), pri AS (
    SELECT s.period_name, SUM(r.sum_amount) AS amount, SUM(r.sum_order) AS buyers
    FROM shifted s JOIN r ON r.day = s.day
    GROUP BY s.period_name
)
SELECT p.period_name,
       CAST(COALESCE(cur.amount, 0) AS DOUBLE) AS amount,
       CAST(COALESCE(pri.amount, 0) AS DOUBLE) AS prior_amount,
       CAST(COALESCE(cur.buyers, 0) AS BIGINT) AS buyers,
       CAST(COALESCE(pri.buyers, 0) AS BIGINT) AS prior_buyers
FROM periods p LEFT JOIN cur USING (period_name) LEFT JOIN pri USING (period_name)
