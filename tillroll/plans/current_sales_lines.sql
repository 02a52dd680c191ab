-- Each line's newest version, without cancelled lines.
SELECT sales_order_key, line_number, create_date, customer_key, english_product_name, cpzl_zw, cplb_zw, unit_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_key, line_number
                               ORDER BY version DESC, change_id DESC) AS place
  FROM ods_sales_line_changes
)
WHERE place = 1 AND is_cancelled = 0
