SELECT grouping(ano, categoria, estado)::INT AS rolled_up, ano, categoria, estado,
       count(DISTINCT order_id) AS qtd_pedidos, count(*) AS qtd_itens,
       sum(price)::DECIMAL(20, 2) AS receita_total, sum(freight)::DECIMAL(20, 2) AS frete_total
FROM (
    SELECT order_id, price, freight, year(purchase)::INT AS ano,
           if(products.sk IS NULL, 'sem_categoria', product_category_name) AS categoria,
           if(customers.sk IS NULL, 'NA', customer_state) AS estado
    FROM facts LEFT JOIN products USING (product_id) LEFT JOIN customers USING (customer_id)
)
GROUP BY CUBE (ano, categoria, estado)
HAVING count(*) > 0
