-- Positions 31 to 60 of the daily sales of calendar days, in date order.
WITH daily AS (
    SELECT create_date,
           CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount,
           COUNT(DISTINCT customer_key) AS sum_order
    FROM ods_sales_orders
    WHERE create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df)
    GROUP BY create_date
), numbered AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY create_date) AS INTEGER) AS page_position, create_date, sum_amount, sum_order,
           CASE WHEN sum_order = 0 THEN NULL ELSE sum_amount / CAST(sum_order AS DOUBLE) END AS amount_div_order
    FROM daily
)
SELECT * FROM numbered WHERE page_position BETWEEN 31 AND 60
