SELECT purchase::DATE AS sale_date, product_category_name AS categoria,
       count(DISTINCT order_id) AS qtd_pedidos, count(*) AS qtd_itens,
       sum(price)::DECIMAL(20, 2) AS receita_total
FROM facts JOIN products USING (product_id)
GROUP BY ALL
