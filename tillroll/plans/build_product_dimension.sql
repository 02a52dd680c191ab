-- Each product once, under its most frequent name, subcategory and category.
WITH space AS (
  SELECT string_agg(chr(code), '') AS c
  FROM (SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198,
                       8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) AS code)
), named AS (
  SELECT english_product_name AS spelling, create_date,
    trim(regexp_replace(split_part(english_product_name, '|', 1), '[' || c || ']+', ' ', 'g')) AS name,
    nullif(trim(cpzl_zw, c), '') AS sub, nullif(trim(cplb_zw, c), '') AS cat
  FROM ods_sales_orders, space
), keyed AS (
  SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS product
  FROM named WHERE name <> ''
), names AS (
  SELECT product, name FROM keyed GROUP BY product, name
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, name) = 1
), subs AS (
  SELECT product, sub FROM keyed WHERE sub IS NOT NULL GROUP BY product, sub
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, sub) = 1
), cats AS (
  SELECT product, cat FROM keyed WHERE cat IS NOT NULL GROUP BY product, cat
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, cat) = 1
), totals AS (
  SELECT product, count(DISTINCT spelling) AS spellings, count(*) AS line_num,
    min(create_date) AS first_day, max(create_date) AS last_day
  FROM keyed GROUP BY product
)
SELECT name AS product_name, sub AS cpzl_zw, cat AS cplb_zw, spellings, line_num, first_day, last_day
FROM totals JOIN names USING (product) LEFT JOIN subs USING (product) LEFT JOIN cats USING (product)
