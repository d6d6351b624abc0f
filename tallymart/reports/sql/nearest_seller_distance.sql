SELECT DISTINCT ON (c.prefix) c.prefix AS customer_prefix, customer_count,
       s.prefix AS seller_prefix,
       2 * 6371 * asin(sqrt(
           sin(radians(c.lat - s.lat) / 2) ** 2
           + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2
       )) AS distance_km
FROM (SELECT prefix, lat, lng, count(*) AS customer_count FROM customer_points GROUP BY ALL) c
LEFT JOIN (SELECT DISTINCT prefix, lat, lng FROM seller_points) s ON true
ORDER BY distance_km, seller_prefix
