-- The register with trimmed places and provinces without their suffix.
WITH space AS (
  SELECT string_agg(chr(code), '') AS c
  FROM (SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198,
                       8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) AS code)
)
SELECT customer_key, register_date,
  nullif(trim(chinese_territory, c), '') AS chinese_territory,
  nullif(regexp_replace(trim(chinese_province, c), '[省市]$', ''), '') AS chinese_province,
  nullif(trim(chinese_city, c), '') AS chinese_city,
  count(*) AS listings
FROM ods_customer, space GROUP BY ALL
