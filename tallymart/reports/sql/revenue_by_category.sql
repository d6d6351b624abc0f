SELECT product_category_name AS categoria, count(*) AS itens_vendidos,
       count(DISTINCT order_id) AS pedidos, sum(price)::DECIMAL(20, 2) AS receita_total,
       round(((1000 * sum(price))::BIGINT // count(price)) * 0.001, 2) AS ticket_medio_item
FROM facts JOIN products USING (product_id)
GROUP BY ALL
