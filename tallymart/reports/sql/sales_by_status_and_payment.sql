SELECT ifnull(statuses.label, 'Não Aplicável') AS descricao_status,
       ifnull(payment_types.label, 'Não Aplicável') AS descricao_pagamento,
       count(DISTINCT order_id) AS qtd_pedidos, sum(price)::DECIMAL(20, 2) AS receita_total
FROM facts
LEFT JOIN statuses ON statuses.code = status
LEFT JOIN payment_types ON payment_types.code = main_type
GROUP BY ALL
