WITH children (reference, value) AS (
    SELECT 'item_order', order_id FROM staged_items
    UNION ALL SELECT 'payment_order', order_id FROM staged_payments
    UNION ALL SELECT 'review_order', order_id FROM staged_reviews
    UNION ALL SELECT 'order_item', order_id FROM staged_orders
    UNION ALL SELECT 'order_customer', customer_id FROM staged_orders
    UNION ALL SELECT 'item_product', product_id FROM staged_items
    UNION ALL SELECT 'item_seller', seller_id FROM staged_items
    UNION ALL SELECT 'product_translation', product_category_name FROM product_rows
    UNION ALL
    SELECT 'customer_geolocation', lpad(customer_zip_code_prefix, 5, '0') FROM customer_rows
    UNION ALL SELECT 'seller_geolocation', lpad(seller_zip_code_prefix, 5, '0') FROM seller_rows
), parents (parent, id) AS (
    SELECT 'order', order_id FROM staged_orders
    UNION SELECT 'item', order_id FROM staged_items
    UNION SELECT 'customer', customer_id FROM customer_rows
    UNION SELECT 'product', product_id FROM product_rows
    UNION SELECT 'seller', seller_id FROM seller_rows
    UNION SELECT 'translation', product_category_name FROM translations
    UNION SELECT 'geolocation', geolocation_zip_code_prefix FROM point_rows
), names AS (
    SELECT unnest([
        'item_order', 'payment_order', 'review_order', 'order_item', 'order_customer',
        'item_product',
        'item_seller', 'product_translation', 'customer_geolocation', 'seller_geolocation'
    ]) AS name
)
SELECT name AS reference, count(children.reference) AS child_rows,
       child_rows - count(value) AS null_rows, count(value) FILTER (id IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (id IS NULL) AS orphan_values
FROM names
LEFT JOIN children ON children.reference = name
LEFT JOIN parents ON parent = split_part(name, '_', 2) AND id = value
GROUP BY name
