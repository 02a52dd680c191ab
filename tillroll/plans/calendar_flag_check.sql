-- Findings of the stored calendar against its rules for 2021-06-15; no rows when it follows them.
WITH expected AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2021-06-16', INTERVAL 1 DAY) t(d)
), stored AS (
    SELECT create_date AS text, TRY_CAST(create_date AS DATE) AS day, * EXCLUDE (create_date) FROM dim_date_df
)
SELECT NULL::DATE AS create_date, 'unparseable' AS problem FROM stored WHERE day IS NULL
UNION ALL
SELECT day, 'duplicate' FROM stored WHERE day IS NOT NULL GROUP BY day HAVING COUNT(*) > 1
UNION ALL
SELECT DISTINCT day, 'extra' FROM stored WHERE day IS NOT NULL AND day NOT IN (SELECT day FROM expected)
UNION ALL
SELECT day, 'missing' FROM expected WHERE day NOT IN (SELECT day FROM stored WHERE day IS NOT NULL)
UNION ALL
SELECT s.day, f.name
FROM stored s JOIN expected e ON s.day = e.day,
     LATERAL (VALUES
        ('is_current_year', s.is_current_year, CASE WHEN year(s.day) = 2021 THEN 1 ELSE 0 END),
        ('is_last_year', s.is_last_year, CASE WHEN year(s.day) = 2020 THEN 1 ELSE 0 END),
        ('is_yesterday', s.is_yesterday, CASE WHEN s.day = DATE '2021-06-14' THEN 1 ELSE 0 END),
        ('is_today', s.is_today, CASE WHEN s.day = DATE '2021-06-15' THEN 1 ELSE 0 END),
        ('is_current_month', s.is_current_month, CASE WHEN year(s.day) = 2021 AND month(s.day) = 6 THEN 1 ELSE 0 END),
        ('is_current_quarter', s.is_current_quarter, CASE WHEN year(s.day) = 2021 AND quarter(s.day) = 2 THEN 1 ELSE 0 END)
     ) AS f(name, stored_flag, expected_flag)
WHERE f.stored_flag IS DISTINCT FROM f.expected_flag
