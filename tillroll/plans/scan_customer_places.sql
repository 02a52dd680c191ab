-- Customer key and the three place columns of every register row.
SELECT customer_key, chinese_territory, chinese_province, chinese_city FROM ods_customer
