WITH spellings AS (
    SELECT prefix, city, regexp_replace(lower(strip_accents(city)), ' +', ' ', 'g') AS name,
           count(*) AS uses
    FROM points WHERE city IS NOT NULL GROUP BY ALL
), names AS (
    SELECT prefix, sum(uses)::BIGINT AS votes, min(city) AS lowest,
           first(city ORDER BY uses DESC, city) AS usual
    FROM spellings GROUP BY prefix, name
)
SELECT prefix AS zip_code_prefix, first(usual ORDER BY votes DESC, lowest) AS city,
       max(votes) AS city_rows, sum(votes)::BIGINT AS total_rows, count(*) AS name_count
FROM names
GROUP BY prefix
