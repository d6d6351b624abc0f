WITH changes AS (FROM latest_profiles WHERE profile_type = 'seller')
SELECT sk AS sk_vendedor, seller_id AS nk_seller_id, seller_city, seller_state,
       seller_zip_code_prefix,
       'unchanged' AS merge_action, sk AS previous_sk
FROM sellers ANTI JOIN changes ON profile_id = seller_id
UNION ALL
SELECT ifnull(sk, (SELECT count(*) FROM sellers)
           + row_number() OVER (PARTITION BY sk ORDER BY md5(profile_id))),
       profile_id, city, state, zip_code_prefix,
       CASE WHEN sk IS NULL THEN 'inserted'
            WHEN [city, state, zip_code_prefix] IS DISTINCT FROM
                 [seller_city, seller_state, seller_zip_code_prefix]
            THEN 'updated' ELSE 'unchanged' END,
       sk
FROM changes LEFT JOIN sellers ON profile_id = seller_id
UNION ALL
SELECT -1, 'N/A', 'N/A', 'NA', '00000', 'unchanged', -1
