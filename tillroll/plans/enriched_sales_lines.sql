-- Every sales line with the places of every register row of its key (NULL
-- matching NULL); unmatched lines keep NULL places.
SELECT s.sales_order_key, s.create_date, s.customer_key, s.english_product_name, s.cpzl_zw, s.cplb_zw, s.unit_price,
       c.chinese_territory, c.chinese_province, c.chinese_city
FROM ods_sales_orders s
LEFT JOIN ods_customer c ON s.customer_key IS NOT DISTINCT FROM c.customer_key
