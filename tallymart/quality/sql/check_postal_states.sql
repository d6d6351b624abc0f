SELECT dimension, member_state, state AS area_state, count(*) AS members,
       count(DISTINCT prefix) AS prefixes
FROM (
    SELECT 'dim_cliente', customer_state, customer_zip_code_prefix FROM customers
    UNION ALL
    SELECT 'dim_vendedor', seller_state, seller_zip_code_prefix FROM sellers
) members (dimension, member_state, given)
JOIN areas ON prefix = lpad(given, 5, '0')
WHERE member_state <> state
GROUP BY ALL
