WITH changes AS (FROM latest_profiles WHERE profile_type = 'customer')
SELECT sk AS sk_cliente, customer_id AS nk_customer_id, customer_unique_id, customer_city,
       customer_state, customer_zip_code_prefix, 'unchanged' AS merge_action, sk AS previous_sk
FROM customers ANTI JOIN changes ON profile_id = customer_id
UNION ALL
SELECT ifnull(sk, (SELECT count(*) FROM customers)
           + row_number() OVER (PARTITION BY sk ORDER BY md5(profile_id))),
       profile_id, changes.customer_unique_id, city, state, zip_code_prefix,
       CASE WHEN sk IS NULL THEN 'inserted'
            WHEN [changes.customer_unique_id, city, state, zip_code_prefix] IS DISTINCT FROM
                 [customers.customer_unique_id, customer_city, customer_state,
                 customer_zip_code_prefix]
            THEN 'updated' ELSE 'unchanged' END,
       sk
FROM changes LEFT JOIN customers ON profile_id = customer_id
UNION ALL
SELECT -1, 'N/A', 'N/A', 'N/A', 'NA', '00000', 'unchanged', -1
