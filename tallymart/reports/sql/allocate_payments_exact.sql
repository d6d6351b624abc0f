WITH weighted AS (
    SELECT order_id, item, sign(paid) AS direction, (100 * abs(paid))::HUGEINT AS cents,
           if(max(price) OVER (PARTITION BY order_id) > 0, 100 * greatest(price, 0), 1)::HUGEINT
               AS weight
    FROM facts
), floored AS (
    SELECT *, (cents * weight) // sum(weight) OVER whole AS whole_cents,
           (cents * weight) % sum(weight) OVER whole AS dropped
    FROM weighted
    WINDOW whole AS (PARTITION BY order_id)
), topped_up AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY dropped DESC, item)
              <= cents - sum(whole_cents) OVER (PARTITION BY order_id) AS gains
    FROM floored
)
SELECT order_id AS nk_order_id, item AS order_item_id,
       ((direction * (whole_cents + gains::INT))::BIGINT * 0.01)::DECIMAL(20, 2) AS allocated
FROM topped_up
