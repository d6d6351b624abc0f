WITH merged AS (
    SELECT product_id, product_category_name
    FROM products ANTI JOIN latest_products USING (product_id)
    UNION ALL
    SELECT product_id, product_category_name FROM latest_products
), sides AS (
    SELECT product_category_name, price, false AS restated
    FROM facts JOIN products USING (product_id)
    UNION ALL
    SELECT product_category_name, price, true FROM facts JOIN merged USING (product_id)
)
SELECT product_category_name AS categoria,
       count(*) FILTER (NOT restated) AS items_before, count(*) FILTER (restated) AS items_after,
       ifnull(sum(price) FILTER (NOT restated), 0)::DECIMAL(20, 2) AS revenue_before,
       ifnull(sum(price) FILTER (restated), 0)::DECIMAL(20, 2) AS revenue_after,
       revenue_after - revenue_before AS revenue_change
FROM sides
GROUP BY categoria
