SELECT order_id, ifnull(fact_count, 0) AS item_count, paid::DECIMAL(20, 2) AS paid, allocated,
       (allocated - paid)::DECIMAL(20, 2) AS difference,
       CASE WHEN item_count = 0 THEN 'no_facts' WHEN paid IS NULL THEN 'no_payment'
            WHEN difference = 0 THEN 'exact'
            WHEN abs(difference) <= 0.005 * item_count THEN 'rounding' ELSE 'mismatch' END
                AS verdict
FROM (
    SELECT order_id, count(*) AS fact_count, sum(share)::DECIMAL(20, 2) AS allocated FROM facts
    GROUP BY ALL
)
FULL JOIN order_payments USING (order_id)
