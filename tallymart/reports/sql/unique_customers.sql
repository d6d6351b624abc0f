SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids,
       count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(20, 2) AS revenue,
       min(purchase)::DATE AS first_purchase, max(purchase)::DATE AS last_purchase,
       order_count > 1 AS is_repeat
FROM facts JOIN customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
