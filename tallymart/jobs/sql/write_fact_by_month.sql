SELECT strftime(purchase, '%Y%m')::INT AS purchase_month, count(*) AS fact_rows,
       count(*) AS distinct_keys, count(DISTINCT order_id) AS order_count,
       sum(price)::DECIMAL(20, 2) AS revenue, sum(freight)::DECIMAL(20, 2) AS freight
FROM facts
GROUP BY purchase_month
