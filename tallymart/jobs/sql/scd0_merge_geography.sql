WITH batches AS (
    SELECT prefix, (extract_date < DATE '2018-01-01') IS NOT TRUE AS added,
           arg_min(city, line) AS city, arg_min(state, line) AS state,
           round(avg(lat), 10) AS latitude, round(avg(lng), 10) AS longitude
    FROM points GROUP BY prefix, added
)
SELECT row_number() OVER (ORDER BY added, md5(prefix)) AS sk_geografia, prefix AS zip_code_prefix,
       city, state, latitude, longitude, if(added, 'inserted', 'unchanged') AS merge_action,
       if(added, NULL, sk_geografia) AS previous_sk
FROM (SELECT DISTINCT ON (prefix) * FROM batches ORDER BY added)
UNION ALL
SELECT -1, '00000', 'N/A', 'NA', NULL, NULL, 'unchanged', -1
