-- The goal multiplier of every calendar day for measures 'amount' and 'order'.
SELECT CAST(c.create_date AS DATE) AS create_date, m.measure,
       CAST(0.85 AS DOUBLE) + CAST(0.25 AS DOUBLE)
           * CAST(('0x' || substr(md5('42|' || m.measure || '|' || c.create_date), 1, 8))::UBIGINT AS DOUBLE)
           / CAST(4294967296.0 AS DOUBLE) AS factor
FROM dim_date_df c CROSS JOIN (VALUES ('amount'), ('order')) AS m(measure)
