SELECT DISTINCT order_id, review_id, score AS review_score, answered AS answered_at,
       (delivery::DATE - estimate::DATE)::INT AS days_late
FROM orders JOIN reviews USING (order_id)
WHERE score IN (1, 2) AND delivery > estimate
  AND answered BETWEEN estimate AND delivery + INTERVAL 720 HOUR
