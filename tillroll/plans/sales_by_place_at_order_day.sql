-- Each line once, at the place that held for its buyer on the order day.
WITH lines AS (
  SELECT row_number() OVER () AS id, * FROM ods_sales_orders
  WHERE create_date IN (SELECT create_date::date FROM dim_date_df)
),
held AS (
  SELECT l.id, p.chinese_territory, p.chinese_province, p.chinese_city,
    row_number() OVER (PARTITION BY l.id ORDER BY p.valid_from DESC NULLS LAST, p.listing_id DESC) AS place
  FROM lines l JOIN ods_customer_places p
    ON p.customer_key = l.customer_key AND (p.valid_from IS NULL OR p.valid_from <= l.create_date)
)
SELECT l.create_date, h.chinese_territory, h.chinese_province, h.chinese_city,
  count(DISTINCT l.sales_order_key) AS order_num, count(DISTINCT l.customer_key) AS customer_num,
  coalesce(sum(l.unit_price), 0)::double AS sum_amount
FROM lines l LEFT JOIN held h ON h.id = l.id AND h.place = 1
GROUP BY ALL
