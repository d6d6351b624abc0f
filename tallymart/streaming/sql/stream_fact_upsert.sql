SELECT order_id AS nk_order_id, item AS order_item_id,
       strftime(purchase, '%Y%m%d')::INT AS sk_data_compra, price AS preco,
       share AS valor_pagamento,
       late AS flag_entrega_atrasada
FROM facts
