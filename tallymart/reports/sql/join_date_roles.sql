SELECT year(purchase)::INT AS ano_compra, month(purchase)::INT AS mes_compra,
       ifnull(year(delivery), 1900)::INT AS ano_entrega,
       ifnull(month(delivery), 1)::INT AS mes_entrega,
       -- Portuguese weekday names, from Sunday
       ifnull(['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira',
               'Sexta-feira', 'Sábado'][dayofweek(delivery) + 1], 'N/A') AS dia_semana_entrega,
       count(*) AS qtd_itens, sum(price)::DECIMAL(20, 2) AS receita_total
FROM facts
GROUP BY ALL
