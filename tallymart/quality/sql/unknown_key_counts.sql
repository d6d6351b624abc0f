WITH counts AS (
    SELECT count(*) AS total_facts, count(*) - count(nullif(COLUMNS('^sk_'), -1))
    FROM fact_keys WHERE in_calendar
)
SELECT key_column, unknown_facts, total_facts
FROM (UNPIVOT counts ON COLUMNS('^sk_') INTO NAME key_column VALUE unknown_facts)
