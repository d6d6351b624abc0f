SELECT customer_state AS estado, count(DISTINCT order_id) AS qtd_pedidos, count(*) AS qtd_itens,
       sum(price)::DECIMAL(20, 2) AS receita_total,
       round(((1000 * sum(freight))::BIGINT // count(freight)) * 0.001, 2) AS frete_medio,
       round(((1000 * sum(price))::BIGINT // count(price)) * 0.001, 2) AS ticket_medio_item
FROM facts JOIN customers USING (customer_id)
GROUP BY ALL
