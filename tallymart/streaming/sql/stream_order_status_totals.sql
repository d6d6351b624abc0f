SELECT status AS order_status, count(*) AS order_count, count(delivery) AS delivered_orders,
       count(*) FILTER (delivery > estimate) AS late_orders
FROM order_versions
WHERE after_feed
GROUP BY status
