WITH gaps AS (
    SELECT order_id,
           date_diff('second', approval, purchase) AS approval_before_purchase,
           date_diff('second', handover, approval) AS handover_before_approval,
           date_diff('second', delivery, handover) AS delivery_before_handover,
           date_diff('second', delivery, purchase) AS delivery_before_purchase,
           date_diff('second', estimate, purchase) AS estimate_before_purchase
    FROM orders
)
FROM (UNPIVOT gaps ON COLUMNS('_before_') INTO NAME rule VALUE seconds_early)
WHERE seconds_early > 0
UNION ALL
SELECT order_id, 'delivered_without_time', NULL FROM orders
WHERE status = 'delivered' AND delivery IS NULL
UNION ALL
SELECT order_id, 'time_without_delivered', NULL FROM orders
WHERE status IS DISTINCT FROM 'delivered' AND delivery IS NOT NULL
