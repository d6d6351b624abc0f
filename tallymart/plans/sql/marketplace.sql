-- Cleaned tables, dimensions and facts, for the statements that follow this WITH clause.
--
-- DuckDB divides decimals as doubles. Exact means and shares therefore cut the quotient off after
-- three places with an integer division, and round that decimal.
WITH
blank AS (SELECT ' ' || chr(9) || chr(13) || chr(10) AS padding),
format AS (
    SELECT '^-?[0-9]{1,9}$' AS int_text,
           '^-?[0-9]{1,8}(\.[0-9]{1,2})?$' AS money_text,
           '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$' AS time_text
),

staged_items AS (SELECT nullif(trim(COLUMNS(t.*), padding), '') FROM raw_order_items t, blank),
staged_orders AS (SELECT nullif(trim(COLUMNS(t.*), padding), '') FROM raw_orders t, blank),
staged_payments AS (
    SELECT nullif(trim(COLUMNS(t.*), padding), '') FROM raw_order_payments t, blank
),
staged_reviews AS (SELECT nullif(trim(COLUMNS(t.*), padding), '') FROM raw_order_reviews t, blank),
customer_rows AS (SELECT nullif(trim(COLUMNS(t.*), padding), '') FROM raw_customers t, blank),
seller_rows AS (SELECT nullif(trim(COLUMNS(t.*), padding), '') FROM raw_sellers t, blank),
translations AS (SELECT nullif(trim(COLUMNS(t.*), padding), '') FROM category_translation t, blank),
product_rows AS (
    SELECT nullif(trim(COLUMNS('_(id|name)$'), padding), ''), COLUMNS('_(lenght|qty|g|cm)$')
    FROM raw_products, blank
),
point_rows AS (
    SELECT nullif(trim(COLUMNS('_(prefix|city|state)$'), padding), ''),
           COLUMNS('_(line|lat|lng|date)$')
    FROM raw_geolocation, blank
),
order_feed AS (
    SELECT update_id, changed_at, nullif(trim(COLUMNS('^(order|customer)_'), padding), '')
    FROM order_updates, blank
),
profile_feed AS (
    FROM (
        SELECT update_id, changed_at,
               nullif(trim(COLUMNS('^(profile|customer|zip|city|state)'), padding), '')
        FROM profile_updates, blank
    )
    WHERE profile_id <> 'N/A' AND (
        length(profile_id) > 50 OR length(customer_unique_id) > 50 OR length(zip_code_prefix) > 10
        OR length(city) > 100 OR length(state) > 2
    ) IS NOT TRUE
),
product_feed AS (
    FROM (
        SELECT update_id, changed_at,
               nullif(trim(COLUMNS('^product_(id|category_name)$'), padding), ''),
               COLUMNS('_(lenght|qty|g|cm)$')
        FROM product_updates, blank
    )
    WHERE product_id <> 'N/A'
      AND (length(product_id) > 50 OR length(product_category_name) > 100) IS NOT TRUE
),

latest_orders AS (
    SELECT DISTINCT ON (order_id) * FROM order_feed WHERE order_id IS NOT NULL
    ORDER BY changed_at DESC, update_id DESC
),
latest_profiles AS (
    SELECT DISTINCT ON (profile_type, profile_id) * FROM profile_feed
    ORDER BY changed_at DESC, update_id DESC
),
latest_products AS (
    SELECT DISTINCT ON (product_id) * FROM product_feed ORDER BY changed_at DESC, update_id DESC
),
updated_orders AS (
    FROM staged_orders ANTI JOIN latest_orders USING (order_id)
    UNION ALL BY NAME
    FROM latest_orders
),

customers AS (
    SELECT row_number() OVER (ORDER BY md5(customer_id)) AS sk, * FROM customer_rows
    WHERE (
        length(customer_id) > 50 OR length(customer_unique_id) > 50 OR length(customer_city) > 100
        OR length(customer_zip_code_prefix) > 10 OR length(customer_state) > 2
    ) IS NOT TRUE
),
sellers AS (
    SELECT row_number() OVER (ORDER BY md5(seller_id)) AS sk, * FROM seller_rows
    WHERE (
        length(seller_id) > 50 OR length(seller_city) > 100
        OR length(seller_zip_code_prefix) > 10 OR length(seller_state) > 2
    ) IS NOT TRUE
),
products AS (
    SELECT row_number() OVER (ORDER BY md5(product_id)) AS sk, * FROM product_rows
    WHERE (length(product_id) > 50 OR length(product_category_name) > 100) IS NOT TRUE
),
points AS (
    SELECT geolocation_line AS line, geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat,
           geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state,
           extract_date
    FROM point_rows
    WHERE prefix <> '00000' AND (
        length(prefix) > 10 OR length(city) > 100 OR length(state) > 2
        OR NOT abs(lat) < 100000 OR NOT abs(lng) < 100000
    ) IS NOT TRUE
),
areas AS (
    SELECT row_number() OVER (ORDER BY md5(prefix)) AS sk, prefix,
           arg_min(city, line) AS city, arg_min(state, line) AS state,
           round(avg(lat), 10) AS lat, round(avg(lng), 10) AS lng
    FROM points GROUP BY prefix
),
positions AS (FROM areas WHERE abs(lat) <= 90 AND abs(lng) <= 180),
-- The fixed order statuses and payment types, with their keys and labels.
statuses (sk, code, label) AS (
    VALUES (1, 'delivered', 'Entregue'),
           (2, 'shipped', 'Enviado'),
           (3, 'canceled', 'Cancelado'),
           (4, 'unavailable', 'Indisponível'),
           (5, 'invoiced', 'Faturado'),
           (6, 'processing', 'Em Processamento'),
           (7, 'created', 'Criado'),
           (8, 'approved', 'Aprovado')
),
payment_types (sk, code, label) AS (
    VALUES (1, 'credit_card', 'Cartão de Crédito'),
           (2, 'boleto', 'Boleto Bancário'),
           (3, 'voucher', 'Voucher / Vale'),
           (4, 'debit_card', 'Cartão de Débito'),
           (5, 'not_defined', 'Não Definido')
),

items AS (
    SELECT order_id, order_item_id::INT AS item, product_id, seller_id,
           try_cast(if(shipping_limit_date ~ time_text, shipping_limit_date, NULL) AS TIMESTAMP)
               AS due,
           if(price ~ money_text, price, NULL)::DECIMAL(10, 2) AS price,
           if(freight_value ~ money_text, freight_value, NULL)::DECIMAL(10, 2) AS freight
    FROM staged_items, format
),
-- Orders as extracted and, with after_feed true, as their latest changes leave them.
order_versions (
    after_feed, update_id, order_id, customer_id, status,
    purchase, approval, handover, delivery, estimate
) AS (
    SELECT after_feed, update_id, order_id, customer_id, order_status, try_cast(
        CASE WHEN COLUMNS('^order_.*_(timestamp|at|date)$') ~ time_text
             THEN COLUMNS('^order_.*_(timestamp|at|date)$') END AS TIMESTAMP
    )
    FROM format, (
        SELECT false AS after_feed, * FROM staged_orders
        UNION ALL BY NAME
        SELECT true AS after_feed, * FROM updated_orders
    )
),
orders AS (FROM order_versions WHERE NOT after_feed),
payments AS (
    SELECT order_id, payment_type,
           if(payment_sequential ~ int_text, payment_sequential, NULL)::INT AS number,
           if(payment_installments ~ int_text, payment_installments, NULL)::INT AS instalments,
           if(payment_value ~ money_text, payment_value, NULL)::DECIMAL(10, 2) AS amount
    FROM staged_payments, format
),
reviews AS (
    SELECT order_id, review_id, if(review_score ~ int_text, review_score, NULL)::INT AS score,
           try_cast(
               if(review_answer_timestamp ~ time_text, review_answer_timestamp, NULL) AS TIMESTAMP
           ) AS answered
    FROM staged_reviews, format
),
order_payments AS (
    SELECT order_id, count(*) AS payment_rows, sum(amount) AS paid, max(instalments) AS instalments,
           first(payment_type ORDER BY amount DESC, number, payment_type) AS main_type
    FROM payments WHERE order_id IS NOT NULL GROUP BY order_id
),
order_scores AS (SELECT order_id, max(score) AS score FROM reviews GROUP BY order_id),

candidate_versions AS (
    SELECT *,
           date_diff('day', purchase::DATE, delivery::DATE)::INT AS days,
           date_diff('day', purchase::DATE, estimate::DATE)::INT AS promised_days,
           coalesce(delivery > estimate, false) AS late,
           year(purchase) BETWEEN 2016 AND 2019
               AND (delivery IS NULL OR year(delivery) BETWEEN 2016 AND 2019) AS in_calendar,
           (100 * sum(price) OVER (PARTITION BY after_feed, order_id))::HUGEINT AS order_cents,
           try_cast(CASE WHEN coalesce(order_cents, 0) = 0 THEN paid ELSE round(
               (10 * (100 * paid)::HUGEINT * (100 * price)::HUGEINT // order_cents)::DECIMAL(30, 0)
               * 0.001, 2
           ) END AS DECIMAL(10, 2)) AS share
    FROM items
    JOIN order_versions USING (order_id)
    LEFT JOIN order_payments USING (order_id)
    LEFT JOIN order_scores USING (order_id)
),
candidates AS (FROM candidate_versions WHERE NOT after_feed),
facts AS (FROM candidates WHERE in_calendar),
fact_keys AS (
    SELECT order_id, item, in_calendar,
           strftime(purchase, '%Y%m%d')::INT AS sk_data_compra,
           ifnull(strftime(delivery, '%Y%m%d')::INT, -1) AS sk_data_entrega,
           ifnull((SELECT sk FROM customers m WHERE m.customer_id = c.customer_id), -1)
               AS sk_cliente,
           ifnull((SELECT sk FROM products m WHERE m.product_id = c.product_id), -1) AS sk_produto,
           ifnull((SELECT sk FROM sellers m WHERE m.seller_id = c.seller_id), -1) AS sk_vendedor,
           ifnull((SELECT sk FROM statuses WHERE code = status), -1)::BIGINT AS sk_status_pedido,
           ifnull((SELECT sk FROM payment_types WHERE code = main_type), -1)::BIGINT
               AS sk_pagamento,
           ifnull((
               SELECT a.sk
               FROM customers m JOIN areas a ON prefix = lpad(customer_zip_code_prefix, 5, '0')
               WHERE m.customer_id = c.customer_id
           ), -1) AS sk_geografia_cliente,
           ifnull((
               SELECT a.sk
               FROM sellers m JOIN areas a ON prefix = lpad(seller_zip_code_prefix, 5, '0')
               WHERE m.seller_id = c.seller_id
           ), -1) AS sk_geografia_vendedor
    FROM candidates c
),
customer_points AS (
    SELECT customer_id, prefix, lat, lng
    FROM customers JOIN positions ON prefix = lpad(customer_zip_code_prefix, 5, '0')
),
seller_points AS (
    SELECT seller_id, prefix, lat, lng
    FROM sellers JOIN positions ON prefix = lpad(seller_zip_code_prefix, 5, '0')
),
shipments AS (
    SELECT facts.*, 2 * 6371 * asin(sqrt(
        sin(radians(c.lat - s.lat) / 2) ** 2
        + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2
    )) AS km
    FROM facts
    LEFT JOIN customer_points c USING (customer_id)
    LEFT JOIN seller_points s USING (seller_id)
)
