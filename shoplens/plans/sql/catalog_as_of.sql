WITH rows AS (
    SELECT DISTINCT item_id, item_name, item_brand, item_category, item_category2, price, currency, valid_from, is_active
    FROM product_catalog
    WHERE valid_from <= TIMESTAMPTZ '2021-01-31 23:59:59+00'
)
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY item_id) AS versions,
           row_number() OVER (PARTITION BY item_id ORDER BY valid_from DESC) AS rn
    FROM rows
)
WHERE rn = 1
