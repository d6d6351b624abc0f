SELECT order_id, status AS order_status, estimate::DATE AS due_date,
       (clock::DATE - estimate::DATE)::INT AS days_overdue
FROM order_versions, (SELECT max(changed_at) AS clock FROM order_feed)
WHERE update_id IS NOT NULL AND delivery IS NULL AND estimate < clock
  AND ifnull(status, '') NOT IN ('delivered', 'canceled', 'unavailable')
