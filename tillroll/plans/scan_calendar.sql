-- The calendar with its text days as dates.
SELECT CAST(create_date AS DATE) AS create_date,
       is_current_year, is_last_year, is_yesterday, is_today, is_current_month, is_current_quarter
FROM dim_date_df
