SELECT seller_state, customer_state, count(*) AS item_count, count(*) FILTER (late) AS late_items,
       avg(date_diff('second', purchase, approval)) / 3600 AS approval_hours,
       avg(date_diff('second', approval, handover)) / 3600 AS handling_hours,
       avg(date_diff('second', handover, delivery)) / 3600 AS transit_hours,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM facts JOIN sellers USING (seller_id) JOIN customers USING (customer_id)
WHERE purchase <= approval AND approval <= handover AND handover <= delivery
GROUP BY seller_state, customer_state
