SELECT seller_state AS estado_vendedor, count(DISTINCT seller_id) AS vendedores,
       count(*) AS itens_entregues, count(*) FILTER (late) AS itens_atrasados,
       round((100000 * itens_atrasados // itens_entregues) * 0.001, 2) AS pct_atraso
FROM facts JOIN sellers USING (seller_id)
WHERE delivery IS NOT NULL
GROUP BY seller_state
