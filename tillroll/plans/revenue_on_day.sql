-- Revenue of the reporting day, the day before, both shifted back 365 days and
-- an outage day; 0 when a day's prices are all null, NULL for a day without lines.
SELECT w.create_date,
       CASE WHEN COUNT(s.create_date) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(s.unit_price), 0) AS DOUBLE) END AS sum_amount
FROM (VALUES (DATE '2021-06-15'), (DATE '2021-06-14'), (DATE '2020-06-15'), (DATE '2020-06-14'), (DATE '2020-06-10'))
     AS w(create_date)
LEFT JOIN ods_sales_orders s ON s.create_date = w.create_date
GROUP BY w.create_date
