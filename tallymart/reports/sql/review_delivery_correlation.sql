WITH rated AS (
    SELECT DISTINCT order_id, year(purchase)::VARCHAR AS purchase_year, score, days,
           late::INT AS late
    FROM facts WHERE score IS NOT NULL AND delivery IS NOT NULL
)
SELECT ifnull(purchase_year, 'all') AS period, count(*) AS order_count,
       if(count(DISTINCT score) > 1 AND count(DISTINCT days) > 1, corr(score, days), NULL)
           AS corr_days,
       if(count(DISTINCT score) > 1 AND count(DISTINCT late) > 1, corr(score, late), NULL)
           AS corr_late
FROM rated
GROUP BY ROLLUP (purchase_year)
