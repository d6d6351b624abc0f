WITH targets (target, has_revenue) AS (
    VALUES ('fato_vendas', true), ('vw_receita_categoria', true), ('vw_estado_pedidos_frete', true),
           ('vw_vendas_tempo', true), ('vw_atraso_entrega', false), ('vw_review_prazo', false)
), judged AS (
    SELECT target, has_revenue, 1 AS counted, price, CASE
        WHEN after_feed IS NULL THEN 'no_order'
        WHEN purchase IS NULL THEN 'no_purchase'
        WHEN year(purchase) NOT BETWEEN 2016 AND 2019 OR year(delivery) NOT BETWEEN 2016 AND 2019
            THEN 'outside_calendar'
        WHEN target = 'vw_receita_categoria' AND p.sk IS NULL
            OR target = 'vw_estado_pedidos_frete' AND c.sk IS NULL
            OR target = 'vw_atraso_entrega' AND s.sk IS NULL THEN 'unknown_member'
        WHEN NOT has_revenue AND delivery IS NULL THEN 'undelivered'
        WHEN target = 'vw_review_prazo' AND score IS NULL THEN 'unscored'
        ELSE 'included' END AS outcome
    FROM targets, items
    LEFT JOIN orders USING (order_id)
    LEFT JOIN order_scores USING (order_id)
    LEFT JOIN products p USING (product_id)
    LEFT JOIN customers c USING (customer_id)
    LEFT JOIN sellers s USING (seller_id)
    UNION ALL
    SELECT target, has_revenue, 0, 0, 'included' FROM targets
)
SELECT target, outcome, sum(counted)::BIGINT AS source_items,
       ifnull(sum(price), 0)::DECIMAL(20, 2) AS source_revenue,
       if(outcome = 'included', source_items, NULL) AS stored_items,
       if(outcome = 'included' AND has_revenue, source_revenue, NULL) AS stored_revenue
FROM judged
GROUP BY target, has_revenue, outcome
