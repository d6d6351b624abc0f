WITH scores AS (
    SELECT seller_id, avg(score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id, score FROM facts) GROUP BY seller_id
), cards AS (
    SELECT seller_id, seller_state, count(DISTINCT order_id) AS order_count, count(*) AS item_count,
           count(*) FILTER (status = 'canceled') AS canceled_items,
           ifnull(sum(price), 0)::DECIMAL(20, 2) AS revenue,
           count(*) FILTER (handover > due) AS late_handovers, mean_score
    FROM facts JOIN sellers USING (seller_id) JOIN scores USING (seller_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC) AS state_rank FROM cards
