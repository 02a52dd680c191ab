-- The seven report columns of the lines ordered from 2021-06-01 up to, not including, 2021-06-16.
SELECT sales_order_key, create_date, customer_key, english_product_name, cpzl_zw, cplb_zw, unit_price
FROM ods_sales_orders
WHERE create_date >= DATE '2021-06-01' AND create_date < DATE '2021-06-16'
