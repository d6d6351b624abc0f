SELECT row_number() OVER (ORDER BY sk_data_compra // 100, md5(order_id || '/' || item)) AS sk_venda,
       COLUMNS('^sk_'), order_id AS nk_order_id, item AS order_item_id, price AS preco,
       freight AS valor_frete, share AS valor_pagamento, instalments AS qtd_parcelas,
       score AS review_score, promised_days AS dias_entrega_estimado, days AS dias_entrega_real,
       late AS flag_entrega_atrasada
FROM facts JOIN fact_keys USING (order_id, item)
