WITH totals AS (
    SELECT product_category_name AS categoria, count(*) AS itens_vendidos,
           sum(price)::DECIMAL(20, 2) AS receita_total
    FROM facts JOIN products USING (product_id)
    GROUP BY ALL
)
FROM (
    SELECT 'receita_total' AS ranked_by,
           row_number() OVER (ORDER BY receita_total DESC, categoria)::INT AS position, *
    FROM totals
    UNION ALL
    SELECT 'itens_vendidos', row_number() OVER (ORDER BY itens_vendidos DESC, categoria)::INT, *
    FROM totals
)
WHERE position <= 5
