WITH used AS (
    SELECT 'order_status' AS name, order_status AS code, count(*) AS uses FROM staged_orders
    GROUP BY ALL
    UNION ALL
    SELECT 'payment_type', payment_type, count(*) FROM staged_payments GROUP BY ALL
), lists AS (
    SELECT 'order_status' AS name, * FROM statuses
    UNION ALL SELECT 'payment_type', * FROM payment_types
)
SELECT name AS column_name, code, ifnull(uses, 0) AS row_count, sk IS NOT NULL AS listed
FROM used FULL JOIN lists USING (name, code)
