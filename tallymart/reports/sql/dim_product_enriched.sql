SELECT sk AS sk_produto, product_id AS nk_product_id,
       ifnull(product_category_name, 'sem_categoria') AS category_name,
       ifnull(product_category_name_english, 'unknown') AS category_name_english,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length, COLUMNS('_(qty|g|cm)$')
FROM products LEFT JOIN translations USING (product_category_name)
UNION ALL
SELECT -1, 'N/A', 'sem_categoria', 'unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL
