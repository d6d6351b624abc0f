SELECT date_trunc('month', purchase)::DATE AS mes_referencia, ifnull(code, 'N/A') AS tipo_pagamento,
       count(*) AS order_count,
       round(
           (100000 * count(*) // sum(count(*)) OVER (PARTITION BY mes_referencia))::BIGINT * 0.001,
           2
       )
           AS pct_orders,
       sum(paid)::DECIMAL(20, 2) AS paid_total,
       round((1000 * sum(instalments)::BIGINT // count(instalments)) * 0.001, 1) AS mean_instalments
FROM (SELECT DISTINCT order_id, purchase, main_type, paid, instalments FROM facts)
LEFT JOIN payment_types ON code = main_type
GROUP BY mes_referencia, tipo_pagamento
