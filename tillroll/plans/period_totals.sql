-- Total revenue and summed daily buyers of the stored report in each period.
SELECT p.period_name,
       CAST(COALESCE(SUM(r.sum_amount) FILTER (WHERE p.hit), 0) AS DOUBLE) AS sum_amount,
       CAST(COALESCE(SUM(r.sum_order) FILTER (WHERE p.hit), 0) AS BIGINT) AS sum_order
FROM dw_order_by_day r,
     LATERAL (VALUES ('today', r.is_today = 1), ('yesterday', r.is_yesterday = 1),
                     ('month', r.is_current_month = 1), ('quarter', r.is_current_quarter = 1),
                     ('year', r.is_current_year = 1)) AS p(period_name, hit)
GROUP BY p.period_name
