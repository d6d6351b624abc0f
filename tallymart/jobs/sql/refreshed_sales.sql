WITH early_areas AS (SELECT DISTINCT prefix FROM points WHERE extract_date < DATE '2018-01-01'),
loaded_members (kind, id, detail, zip) AS (
    SELECT 'customer', customer_id, customer_state, customer_zip_code_prefix FROM customers
    UNION ALL
    SELECT 'seller', seller_id, seller_state, seller_zip_code_prefix FROM sellers
    UNION ALL
    SELECT 'product', product_id, product_category_name, NULL FROM products
),
changed_members (kind, id, detail, zip) AS (
    SELECT profile_type, profile_id, state, zip_code_prefix FROM latest_profiles
    WHERE profile_type IN ('customer', 'seller')
    UNION ALL
    SELECT 'product', product_id, product_category_name, NULL FROM latest_products
),
members AS (
    SELECT false AS is_current, kind, id, detail, prefix
    FROM loaded_members LEFT JOIN early_areas ON prefix = lpad(zip, 5, '0')
    UNION ALL
    SELECT true, kind, id, detail, prefix
    FROM (
        FROM changed_members
        UNION ALL
        FROM loaded_members ANTI JOIN changed_members USING (kind, id)
    )
    LEFT JOIN areas ON prefix = lpad(zip, 5, '0')
),
sales AS (
    SELECT after_feed, order_id, item, c.detail AS customer_state, p.detail AS category_name,
           s.detail AS seller_state, {
               bought: purchase::DATE, arrived: ifnull(delivery::DATE, DATE '1900-01-01'),
               customer: c.id, product: p.id, seller: s.id, status: st.code, payment: pt.code,
               customer_area: c.prefix, seller_area: s.prefix, price: price, freight: freight,
               share: share, instalments: instalments, score: score, promised: promised_days,
               days: days, late: late
           } AS fact
    FROM (FROM candidate_versions WHERE in_calendar)
    LEFT JOIN (FROM members WHERE kind = 'customer') c
        ON c.is_current = after_feed AND c.id = customer_id
    LEFT JOIN (FROM members WHERE kind = 'product') p
        ON p.is_current = after_feed AND p.id = product_id
    LEFT JOIN (FROM members WHERE kind = 'seller') s
        ON s.is_current = after_feed AND s.id = seller_id
    LEFT JOIN statuses st ON st.code = status
    LEFT JOIN payment_types pt ON pt.code = main_type
),
before AS (
    SELECT order_id, item, fact AS earlier, row_number() OVER (
        ORDER BY date_trunc('month', fact.bought), md5(order_id || '/' || item)
    ) AS previous_sk
    FROM sales WHERE NOT after_feed
)
SELECT order_id AS nk_order_id, item AS order_item_id,
       CASE WHEN previous_sk IS NULL THEN 'inserted'
            WHEN fact IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change_type,
       fact.bought AS data_compra, fact.arrived AS data_entrega,
       ifnull(fact.customer, 'N/A') AS nk_customer_id,
       if(fact.customer IS NULL, 'NA', customer_state) AS customer_state,
       ifnull(fact.product, 'N/A') AS nk_product_id,
       if(fact.product IS NULL, 'sem_categoria', category_name) AS category_name,
       ifnull(fact.seller, 'N/A') AS nk_seller_id,
       if(fact.seller IS NULL, 'NA', seller_state) AS seller_state,
       ifnull(fact.status, 'N/A') AS status_pedido, ifnull(fact.payment, 'N/A') AS tipo_pagamento,
       ifnull(fact.customer_area, '00000') AS customer_geo_prefix,
       ifnull(fact.seller_area, '00000') AS seller_geo_prefix,
       fact.price AS preco, fact.freight AS valor_frete, fact.share AS valor_pagamento,
       fact.instalments AS qtd_parcelas, fact.score AS review_score,
       fact.promised AS dias_entrega_estimado, fact.days AS dias_entrega_real,
       fact.late AS flag_entrega_atrasada,
       ifnull(previous_sk, (SELECT count(*) FROM before) + row_number() OVER (
           PARTITION BY previous_sk ORDER BY md5(order_id || '/' || item)
       )) AS sk_venda,
       previous_sk
FROM (FROM sales WHERE after_feed) LEFT JOIN before USING (order_id, item)
