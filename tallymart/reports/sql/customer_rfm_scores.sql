WITH persons AS (
    SELECT customer_unique_id,
           (max(max(purchase::DATE)) OVER () - max(purchase::DATE))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, ifnull(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM facts JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM persons
