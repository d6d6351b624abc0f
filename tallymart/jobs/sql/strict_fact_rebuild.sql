WITH counts AS (
    SELECT (SELECT count(price) + count(freight_value) FROM staged_items)
           - (SELECT count(price) + count(freight) FROM items)
           + (SELECT count(payment_value) + count(payment_installments) FROM staged_payments)
           - (SELECT count(amount) + count(instalments) FROM payments)
           + (SELECT count(review_score) FROM staged_reviews) - (SELECT count(score) FROM reviews)
           + (
               SELECT count(order_purchase_timestamp) + count(order_delivered_customer_date)
                      + count(order_estimated_delivery_date)
               FROM staged_orders
           ) - (SELECT count(purchase) + count(delivery) + count(estimate)
           FROM orders) AS malformed_value,
           count(*) FILTER (purchase IS NULL) AS purchase_missing,
           count(*) FILTER (year(purchase) NOT BETWEEN 2016 AND 2019) AS purchase_outside_calendar,
           count(*) FILTER (year(delivery) NOT BETWEEN 2016 AND 2019) AS delivery_outside_calendar
    FROM candidates
)
SELECT *, max(violations) OVER () = 0 AS published, (SELECT count(*) FROM facts) AS fact_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE violations)
