WITH roles (key_column, highest) AS (
    VALUES ('sk_data_compra', NULL), ('sk_data_entrega', NULL),
           ('sk_cliente', (SELECT count(*) FROM customers)),
           ('sk_produto', (SELECT count(*) FROM products)),
           ('sk_vendedor', (SELECT count(*) FROM sellers)),
           ('sk_status_pedido', 8), ('sk_pagamento', 5),
           ('sk_geografia_cliente', (SELECT count(*) FROM areas)),
           ('sk_geografia_vendedor', (SELECT count(*) FROM areas))
), checked AS (
    SELECT key_column, key, key <> -1 AND NOT if(
        highest IS NULL, key BETWEEN 20160101 AND 20191231, key BETWEEN 1 AND highest
    ) AS orphan
    FROM roles
    LEFT JOIN (UNPIVOT fact_keys ON COLUMNS('^sk_') INTO NAME key_column VALUE key)
      USING (key_column)
)
SELECT key_column, count(key) AS checked_rows, count(key) FILTER (orphan) AS orphan_rows,
       count(DISTINCT key) FILTER (orphan) AS orphan_keys
FROM checked
GROUP BY key_column
