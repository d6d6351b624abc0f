WITH arrivals (key_column, natural_key, taken) AS (
    SELECT 'sk_cliente', profile_id, (SELECT count(*) FROM customers)
    FROM latest_profiles ANTI JOIN customers ON profile_id = customer_id
    WHERE profile_type = 'customer'
    UNION ALL
    SELECT 'sk_vendedor', profile_id, (SELECT count(*) FROM sellers)
    FROM latest_profiles ANTI JOIN sellers ON profile_id = seller_id WHERE profile_type = 'seller'
    UNION ALL
    SELECT 'sk_produto', product_id, (SELECT count(*) FROM products)
    FROM latest_products ANTI JOIN products USING (product_id)
), numbered AS (
    SELECT *,
           taken + row_number() OVER (PARTITION BY key_column ORDER BY md5(natural_key)) AS new_key
    FROM arrivals
), wanted AS (
    UNPIVOT facts ON customer_id AS sk_cliente, seller_id AS sk_vendedor, product_id AS sk_produto
    INTO NAME key_column VALUE natural_key
)
SELECT order_id AS nk_order_id, item AS order_item_id, key_column, natural_key, new_key
FROM wanted JOIN numbered USING (key_column, natural_key)
