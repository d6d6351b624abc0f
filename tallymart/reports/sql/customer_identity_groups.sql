WITH RECURSIVE pairs AS (
    FROM (
        SELECT customer_id, customer_unique_id AS person FROM customers
        UNION
        SELECT profile_id, customer_unique_id FROM profile_feed WHERE profile_type = 'customer'
    )
    WHERE person <> 'N/A'
), links AS (
    SELECT DISTINCT a.person, b.person AS other FROM pairs a JOIN pairs b USING (customer_id)
), reached AS (
    FROM links
    UNION
    SELECT reached.person, links.other FROM reached JOIN links ON links.person = reached.other
), masters AS (
    SELECT person, min(other) AS master_id, count(*) AS group_size FROM reached GROUP BY person
)
SELECT person AS customer_unique_id, master_id, group_size, customer_ids
FROM masters JOIN (
    SELECT master_id, count(DISTINCT customer_id) AS customer_ids
    FROM masters JOIN pairs USING (person) GROUP BY master_id
) USING (master_id)
