SELECT (250 * floor(km / 250))::INT AS band_km, count(*) AS item_count,
       round(((1000 * sum(freight))::BIGINT // count(freight)) * 0.001, 2) AS mean_freight,
       round((1000 * sum(days)::BIGINT // count(days)) * 0.001, 1) AS mean_days
FROM shipments
GROUP BY ALL
