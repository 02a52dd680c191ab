-- Every stored sales line.
SELECT sales_order_key, create_date, customer_key, english_product_name, cpzl_zw, cplb_zw, unit_price, loaded_at
FROM ods_sales_orders
