-- Register keys listed more than once, their distinct places and their sales lines.
WITH listed AS (
    SELECT customer_key, COUNT(*) AS listings,
           COUNT(DISTINCT (chinese_territory, chinese_province, chinese_city)) AS distinct_places
    FROM ods_customer
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
    HAVING COUNT(*) > 1
)
SELECT l.customer_key, l.listings, l.distinct_places,
       (SELECT COUNT(*) FROM ods_sales_orders s WHERE s.customer_key = l.customer_key) AS affected_lines
FROM listed l
