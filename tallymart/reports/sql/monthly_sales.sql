SELECT year(purchase)::INT AS ano, month(purchase)::INT AS mes,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(purchase)] AS nome_mes,  -- Portuguese month names
       date_trunc('month', purchase)::DATE AS mes_referencia,
       count(DISTINCT order_id) AS qtd_pedidos, count(*) AS qtd_itens,
       sum(price)::DECIMAL(20, 2) AS receita_total,
       round(((1000 * sum(price))::BIGINT // count(price)) * 0.001, 2) AS ticket_medio_item
FROM facts
GROUP BY ALL
