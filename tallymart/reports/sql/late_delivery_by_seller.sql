SELECT seller_state AS estado_vendedor, seller_id AS vendedor, count(*) AS itens_entregues,
       count(*) FILTER (late) AS itens_atrasados,
       round((100000 * itens_atrasados // itens_entregues) * 0.001, 2) AS pct_atraso,
       round((1000 * sum(days)::BIGINT // count(days)) * 0.001, 1) AS dias_entrega_medio,
       round((1000 * sum(promised_days)::BIGINT // count(promised_days)) * 0.001, 1)
           AS dias_estimado_medio
FROM facts JOIN sellers USING (seller_id)
WHERE delivery IS NOT NULL
GROUP BY seller_state, seller_id
