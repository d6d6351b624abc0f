WITH totals AS (
    SELECT customer_state AS estado, count(DISTINCT order_id) AS qtd_pedidos,
           round(((1000 * sum(freight))::BIGINT // count(freight)) * 0.001, 2) AS frete_medio
    FROM facts JOIN customers USING (customer_id)
    GROUP BY ALL
)
FROM (
    SELECT 'qtd_pedidos' AS ranked_by,
           row_number() OVER (ORDER BY qtd_pedidos DESC, estado)::INT AS position, *
    FROM totals
    UNION ALL
    SELECT 'frete_medio', row_number() OVER (ORDER BY frete_medio DESC, estado)::INT, * FROM totals
)
WHERE position <= 5
