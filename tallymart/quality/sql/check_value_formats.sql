WITH typed_text AS (
    SELECT 'raw_order_items' AS table_name, order_item_id, shipping_limit_date, price, freight_value
    FROM staged_items
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, COLUMNS('_(timestamp|at|date)$') FROM staged_orders
    UNION ALL BY NAME
    SELECT 'raw_order_payments' AS table_name, payment_sequential, payment_installments,
           payment_value
    FROM staged_payments
    UNION ALL BY NAME
    SELECT 'raw_order_reviews' AS table_name, COLUMNS('_(score|timestamp|date)$')
    FROM staged_reviews
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM format,
     (UNPIVOT typed_text ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE bad_value)
WHERE NOT CASE
    WHEN column_name ~ '^.*_(timestamp|at|date)$'
    THEN bad_value ~ time_text AND try_cast(bad_value AS TIMESTAMP) IS NOT NULL
    WHEN column_name ~ '^(price|.*_value)$' THEN bad_value ~ money_text
    ELSE bad_value ~ int_text
END
GROUP BY ALL
