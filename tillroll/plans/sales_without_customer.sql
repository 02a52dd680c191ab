-- Lines whose buyer is NULL or equals no key of the customer register.
SELECT s.sales_order_key, s.create_date, s.customer_key, s.english_product_name, s.cpzl_zw, s.cplb_zw,
       s.unit_price, s.loaded_at
FROM ods_sales_orders s
WHERE s.customer_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM ods_customer c WHERE c.customer_key = s.customer_key)
