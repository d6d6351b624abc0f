SELECT year(purchase)::INT AS ano, quarter(purchase)::INT AS trimestre,
       -- Portuguese weekday names, from Sunday
       ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sábado'][dayofweek(purchase) + 1] AS dia_semana,
       isodow(purchase) >= 6 AS flag_fim_semana, count(DISTINCT order_id) AS qtd_pedidos,
       count(*) AS qtd_itens, sum(price)::DECIMAL(20, 2) AS receita_total
FROM facts
GROUP BY ALL
