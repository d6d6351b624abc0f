WITH counts AS (
    SELECT 'dim_cliente' AS table_name,
           count_if(length(customer_id) > 50) AS customer_id_too_long,
           count_if(length(customer_unique_id) > 50) AS customer_unique_id_too_long,
           count_if(length(customer_zip_code_prefix) > 10) AS customer_zip_code_prefix_too_long,
           count_if(length(customer_city) > 100) AS customer_city_too_long,
           count_if(length(customer_state) > 2) AS customer_state_too_long
    FROM customer_rows
    UNION ALL BY NAME
    SELECT 'dim_vendedor' AS table_name,
           count_if(length(seller_id) > 50) AS seller_id_too_long,
           count_if(length(seller_zip_code_prefix) > 10) AS seller_zip_code_prefix_too_long,
           count_if(length(seller_city) > 100) AS seller_city_too_long,
           count_if(length(seller_state) > 2) AS seller_state_too_long
    FROM seller_rows
    UNION ALL BY NAME
    SELECT 'dim_produto' AS table_name,
           count_if(length(product_id) > 50) AS product_id_too_long,
           count_if(length(product_category_name) > 100) AS product_category_name_too_long
    FROM product_rows
    UNION ALL BY NAME
    SELECT 'dim_geografia' AS table_name,
           count_if(prefix IS NULL) AS geolocation_zip_code_prefix_missing,
           count_if(prefix = '00000') AS geolocation_zip_code_prefix_reserved,
           count_if(length(prefix) > 10) AS geolocation_zip_code_prefix_too_long,
           count_if(NOT abs(geolocation_lat) < 100000) AS geolocation_lat_too_large,
           count_if(NOT abs(geolocation_lng) < 100000) AS geolocation_lng_too_large,
           count_if(length(geolocation_city) > 100) AS geolocation_city_too_long,
           count_if(length(geolocation_state) > 2) AS geolocation_state_too_long
    FROM (SELECT *, geolocation_zip_code_prefix AS prefix FROM point_rows)
    UNION ALL BY NAME
    SELECT 'fato_vendas' AS table_name,
           count_if(purchase IS NULL) AS purchase_missing,
           count_if(year(purchase) NOT BETWEEN 2016 AND 2019) AS purchase_outside_calendar,
           count_if(year(delivery) NOT BETWEEN 2016 AND 2019) AS delivery_outside_calendar
    FROM candidates
)
SELECT table_name, rule, found::BIGINT AS rejected_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME rule VALUE found)
WHERE found > 0
