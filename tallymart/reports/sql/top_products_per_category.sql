SELECT categoria,
       row_number() OVER (PARTITION BY categoria ORDER BY revenue DESC, product_id)::INT
           AS position,
       product_id, item_count, revenue
FROM (
    SELECT product_category_name AS categoria, product_id, count(*) AS item_count,
           ifnull(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM facts JOIN products USING (product_id)
    GROUP BY ALL
)
QUALIFY position <= 5
