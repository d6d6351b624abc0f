SELECT categoria, (row_number() OVER falling)::INT AS position, receita_total,
       (sum(receita_total) OVER falling)::DECIMAL(20, 2) AS cumulative_revenue,
       receita_total / nullif(sum(receita_total) OVER (), 0) AS revenue_share,
       cumulative_revenue / nullif(sum(receita_total) OVER (), 0) AS cumulative_share
FROM (
    SELECT product_category_name AS categoria,
           ifnull(sum(price), 0)::DECIMAL(20, 2) AS receita_total
    FROM facts JOIN products USING (product_id)
    GROUP BY ALL
)
WINDOW falling AS (ORDER BY receita_total DESC, categoria)
