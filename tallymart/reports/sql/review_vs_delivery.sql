SELECT score AS nota, count(*) AS qtd_avaliacoes,
       round((1000 * sum(days)::BIGINT // count(days)) * 0.001, 1) AS dias_entrega_medio,
       round((1000 * sum(promised_days)::BIGINT // count(promised_days)) * 0.001, 1)
           AS dias_estimado_medio,
       round((100000 * count(*) FILTER (late) // count(*)) * 0.001, 2) AS pct_atraso
FROM facts
WHERE score IS NOT NULL AND delivery IS NOT NULL
GROUP BY score
