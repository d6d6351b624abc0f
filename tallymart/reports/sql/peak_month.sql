SELECT date_trunc('month', purchase)::DATE AS mes_referencia,
       count(DISTINCT order_id) AS qtd_pedidos, count(*) AS qtd_itens,
       sum(price)::DECIMAL(20, 2) AS receita_total
FROM facts
GROUP BY ALL
ORDER BY qtd_pedidos DESC, mes_referencia
LIMIT 1
