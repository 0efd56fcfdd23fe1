WITH landed AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at) = 1),
held AS (SELECT o_orderkey, o_custkey, ingested_at AS landed_at FROM landed
         WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM accounts WHERE c_custkey IS NOT NULL)),
supply AS (SELECT c_custkey, changed_at, change_id FROM account_changes WHERE op IN ('I', 'U')
           QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at, change_id) = 1)
SELECT o_orderkey, o_custkey, landed_at,
       CASE WHEN changed_at <= landed_at THEN 'known' WHEN changed_at <= landed_at + INTERVAL 168 HOUR THEN 'resolved' ELSE 'unmatched' END AS outcome,
       CASE WHEN changed_at <= landed_at + INTERVAL 168 HOUR THEN change_id END AS change_id,
       CASE WHEN changed_at <= landed_at THEN landed_at WHEN changed_at <= landed_at + INTERVAL 168 HOUR THEN changed_at
            ELSE landed_at + INTERVAL 168 HOUR END AS released_at
FROM held LEFT JOIN supply ON o_custkey = c_custkey
