WITH ch AS (SELECT DISTINCT * FROM account_changes),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT coalesce(l.c_custkey, a.c_custkey) AS c_custkey,
       CASE WHEN l.c_custkey IS NOT NULL THEN l.c_name ELSE a.c_name END AS c_name,
       CASE WHEN l.c_custkey IS NOT NULL THEN l.c_mktsegment ELSE a.c_mktsegment END AS c_mktsegment,
       CASE WHEN l.c_custkey IS NOT NULL THEN l.c_nationkey ELSE a.c_nationkey END AS c_nationkey,
       CASE WHEN l.c_custkey IS NOT NULL THEN l.c_acctbal ELSE a.c_acctbal END AS c_acctbal,
       l.change_id AS last_change_id, l.changed_at AS last_changed_at
FROM accounts a FULL JOIN last l ON a.c_custkey = l.c_custkey
WHERE l.op IS NULL OR l.op <> 'D'
