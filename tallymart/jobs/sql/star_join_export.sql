SELECT order_id AS nk_order_id, item AS order_item_id, price AS preco,
       purchase::DATE AS data_compra,
       ifnull(delivery::DATE, DATE '1900-01-01') AS data_entrega,
       ifnull(c.customer_id, 'N/A') AS nk_customer_id,
       if(c.sk IS NULL, 'NA', customer_state) AS customer_state,
       ifnull(p.product_id, 'N/A') AS nk_product_id,
       if(p.sk IS NULL, 'sem_categoria', product_category_name) AS category_name,
       ifnull(s.seller_id, 'N/A') AS nk_seller_id,
       if(s.sk IS NULL, 'NA', seller_state) AS seller_state,
       if(sk_status_pedido > 0, status, 'N/A') AS status_pedido,
       if(sk_pagamento > 0, main_type, 'N/A') AS tipo_pagamento,
       ifnull((SELECT prefix FROM areas WHERE areas.sk = sk_geografia_cliente), '00000')
           AS customer_geo_prefix,
       ifnull((SELECT prefix FROM areas WHERE areas.sk = sk_geografia_vendedor), '00000')
           AS seller_geo_prefix
FROM facts JOIN fact_keys USING (order_id, item)
LEFT JOIN customers c ON c.sk = sk_cliente
LEFT JOIN products p ON p.sk = sk_produto
LEFT JOIN sellers s ON s.sk = sk_vendedor
