WITH texts AS (
    SELECT 'raw_customers' AS table_name, customer_id AS row_key, * FROM customer_rows
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS table_name, seller_id AS row_key, * FROM seller_rows
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, product_id AS row_key, product_id, product_category_name
    FROM product_rows
    UNION ALL BY NAME
    SELECT 'raw_geolocation' AS table_name, geolocation_line::VARCHAR AS row_key,
           COLUMNS('_(prefix|city|state)$')
    FROM point_rows
)
SELECT table_name, column_name, row_key, length(text)::INT AS actual_size,
       CASE WHEN column_name LIKE '%id' THEN 50 WHEN column_name LIKE '%prefix' THEN 10
            WHEN column_name LIKE '%state' THEN 2 ELSE 100 END AS max_size
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE text)
WHERE actual_size > max_size
UNION ALL
SELECT 'raw_geolocation', column_name, geolocation_line::VARCHAR,
       if(isfinite(degrees), length(printf('%.0f', floor(abs(degrees)))), NULL)::INT, 5
FROM (UNPIVOT point_rows ON geolocation_lat, geolocation_lng INTO NAME column_name VALUE degrees)
WHERE NOT abs(degrees) < 100000
UNION ALL
SELECT 'raw_order_items', column_name, order_id || '/' || order_item_id,
       length(split_part(ltrim(amount, '-'), '.', 1))::INT, 8
FROM (UNPIVOT staged_items ON price, freight_value INTO NAME column_name VALUE amount)
WHERE amount ~ '^-?[0-9]{9,}(\.[0-9]+)?$'
