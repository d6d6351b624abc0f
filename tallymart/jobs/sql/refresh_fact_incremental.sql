WITH before AS (
    SELECT order_id, item, row_number() OVER (
        ORDER BY date_trunc('month', purchase), md5(order_id || '/' || item)
    ) AS previous_sk
    FROM facts
), rebuilt AS (
    SELECT order_id, item, update_id, strftime(purchase, '%Y%m%d')::INT AS sk_data_compra,
           ifnull(strftime(delivery, '%Y%m%d')::INT, -1) AS sk_data_entrega,
           ifnull(sk, -1)::BIGINT AS sk_status_pedido, days, late
    FROM candidate_versions LEFT JOIN statuses ON code = status
    WHERE after_feed AND in_calendar
)
SELECT order_id AS nk_order_id, item AS order_item_id,
       CASE WHEN previous_sk IS NULL THEN 'inserted' WHEN late IS NULL THEN 'deleted'
            WHEN update_id IS NULL THEN 'untouched' ELSE 'refreshed' END AS change_type,
       sk_data_compra, sk_data_entrega, sk_status_pedido, days AS dias_entrega_real,
       late AS flag_entrega_atrasada,
       if(late IS NULL, NULL, ifnull(previous_sk, (SELECT count(*) FROM before)
           + row_number() OVER (
           PARTITION BY previous_sk ORDER BY md5(order_id || '/' || item)
       ))) AS sk_venda,
       previous_sk
FROM before FULL JOIN rebuilt USING (order_id, item)
