SELECT order_id, payment_rows, paid::DECIMAL(20, 2) AS valor_total, instalments AS qtd_parcelas,
       main_type AS tipo_pagamento, ifnull(sk, -1)::BIGINT AS sk_pagamento
FROM order_payments LEFT JOIN payment_types ON code = main_type
