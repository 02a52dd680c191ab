-- The ten products with the highest revenue in each category over the current month.
WITH totals AS (
    SELECT cplb_zw, english_product_name, CAST(COALESCE(SUM(unit_price), 0) AS DOUBLE) AS sum_amount
    FROM ods_sales_orders
    WHERE cplb_zw IS NOT NULL AND english_product_name IS NOT NULL
      AND create_date IN (SELECT CAST(create_date AS DATE) FROM dim_date_df WHERE is_current_month = 1)
    GROUP BY cplb_zw, english_product_name
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY cplb_zw ORDER BY sum_amount DESC, english_product_name)
                   AS INTEGER) AS product_rank
    FROM totals
)
SELECT * FROM ranked WHERE product_rank <= 10
