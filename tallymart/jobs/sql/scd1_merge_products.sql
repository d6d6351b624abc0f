WITH before AS (
    SELECT sk, product_id, struct_pack(*COLUMNS('_(name|lenght|qty|g|cm)$')) AS held FROM products
),
changes AS (
    SELECT product_id, struct_pack(*COLUMNS('_(name|lenght|qty|g|cm)$')) AS sent
    FROM latest_products
)
SELECT * RENAME (
    product_category_name AS category_name, product_name_lenght AS product_name_length,
    product_description_lenght AS product_description_length
)
FROM (
    SELECT ifnull(sk, (SELECT count(*) FROM products)
               + row_number() OVER (PARTITION BY sk ORDER BY md5(product_id)))
               AS sk_produto,
           product_id AS nk_product_id, unnest(ifnull(sent, held)),
           CASE WHEN sk IS NULL THEN 'inserted'
                WHEN ifnull(sent, held) IS DISTINCT FROM held THEN 'updated'
                ELSE 'unchanged' END AS merge_action,
           sk AS previous_sk
    FROM before FULL JOIN changes USING (product_id)
)
UNION ALL
SELECT -1, 'N/A', 'sem_categoria', NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'unchanged', -1
