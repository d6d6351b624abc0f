SELECT order_id AS nk_order_id, count(*) AS qtd_itens, sum(price)::DECIMAL(20, 2) AS total_preco,
       sum(freight)::DECIMAL(20, 2) AS total_frete, sum(share)::DECIMAL(20, 2) AS total_pagamento,
       instalments AS qtd_parcelas, score AS review_score
FROM facts
GROUP BY ALL
