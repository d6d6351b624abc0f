WITH keyed (table_name, key, content) AS (
    SELECT 'raw_orders', [order_id], [*COLUMNS(*)] FROM staged_orders
    UNION ALL SELECT 'raw_order_items', [order_id, order_item_id], [*COLUMNS(*)] FROM staged_items
    UNION ALL
    SELECT 'raw_order_payments', [order_id, payment_sequential], [*COLUMNS(*)] FROM staged_payments
    UNION ALL SELECT 'raw_order_reviews', [review_id], [*COLUMNS(*)] FROM staged_reviews
    UNION ALL SELECT 'raw_customers', [customer_id], [*COLUMNS(*)] FROM customer_rows
    UNION ALL SELECT 'raw_sellers', [seller_id], [*COLUMNS(*)] FROM seller_rows
    UNION ALL
    SELECT 'raw_products', [product_id], [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_rows)
)
SELECT table_name, key[1] AS key_1, key[2] AS key_2, count(*) AS row_count,
       count(DISTINCT content) AS distinct_rows
FROM keyed
WHERE list_count(key) = length(key)
GROUP BY ALL
HAVING row_count > 1
