WITH filled AS (
    SELECT 'raw_order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM staged_items
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM staged_orders
    UNION ALL BY NAME
    SELECT 'raw_order_payments' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM staged_payments
    UNION ALL BY NAME
    SELECT 'raw_order_reviews' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM staged_reviews
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM customer_rows
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM seller_rows
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM product_rows
    UNION ALL BY NAME
    SELECT 'raw_geolocation' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM point_rows
)
SELECT table_name, column_name, row_count, row_count - present AS missing,
       table_name || '.' || column_name IN (
           'raw_orders.order_id', 'raw_orders.order_purchase_timestamp', 'raw_order_items.order_id',
           'raw_order_items.order_item_id', 'raw_customers.customer_id', 'raw_sellers.seller_id',
           'raw_products.product_id', 'raw_geolocation.geolocation_zip_code_prefix'
       ) AS required,
       NOT (required AND missing > 0) AS passed
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present
)
