-- Lines that can never reach the daily report, with the reason.
SELECT s.*, CASE WHEN s.create_date IS NULL THEN 'null_date' ELSE 'outside_calendar' END AS reason
FROM ods_sales_orders s
WHERE s.create_date IS NULL
   OR s.create_date NOT IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
