WITH all_days AS (
    SELECT unnest(generate_series(min(purchase)::DATE, max(purchase)::DATE, INTERVAL 1 DAY))::DATE
        AS sale_date
    FROM facts
), counts AS (
    SELECT sale_date, count(DISTINCT order_id) AS order_count
    FROM all_days LEFT JOIN facts ON sale_date = purchase::DATE
    GROUP BY ALL
), history AS (
    SELECT *, (
        SELECT if(count(*) = 28, sum(order_count), NULL) FROM counts earlier
        WHERE today.sale_date - earlier.sale_date BETWEEN 1 AND 28
    ) AS earlier_orders
    FROM counts today
)
SELECT sale_date, order_count, earlier_orders / 28 AS baseline,
       (earlier_orders > 0 AND 14 * order_count >= earlier_orders) IS TRUE AS is_spike
FROM history
