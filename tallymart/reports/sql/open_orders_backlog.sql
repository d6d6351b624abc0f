WITH live AS (
    SELECT purchase, delivery, estimate, if(sk IS NULL, 'NA', customer_state) AS customer_state
    FROM orders LEFT JOIN customers USING (customer_id)
    WHERE year(purchase) BETWEEN 2016 AND 2019
      AND ifnull(status, '') NOT IN ('canceled', 'unavailable')
), open_days AS (
    SELECT *, unnest(generate_series(
        purchase::DATE, least(delivery::DATE - 1, (SELECT max(purchase)::DATE FROM live)),
        INTERVAL 1 DAY
    ))::DATE AS backlog_date
    FROM live
)
SELECT backlog_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (estimate::DATE <= backlog_date) AS overdue_orders
FROM open_days
GROUP BY ALL
