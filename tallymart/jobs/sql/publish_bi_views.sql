SELECT 'vw_receita_categoria' AS v, count(DISTINCT [product_category_name]) AS count
FROM facts JOIN products USING (product_id)
UNION ALL
SELECT 'vw_estado_pedidos_frete', count(DISTINCT [customer_state])
FROM facts JOIN customers USING (customer_id)
UNION ALL
SELECT 'vw_vendas_tempo', count(DISTINCT date_trunc('month', purchase)) FROM facts
UNION ALL
SELECT 'vw_atraso_entrega', count(DISTINCT seller_id)
FROM facts JOIN sellers USING (seller_id) WHERE delivery IS NOT NULL
UNION ALL
SELECT 'vw_review_prazo', count(DISTINCT score) FROM facts WHERE delivery IS NOT NULL
