WITH ch AS (SELECT DISTINCT * FROM account_changes),
last AS (SELECT c_custkey, op FROM ch QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT c.c_custkey, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE op = 'I')::BIGINT AS inserts, count(*) FILTER (WHERE op = 'U')::BIGINT AS updates,
       count(*) FILTER (WHERE op = 'D')::BIGINT AS deletes,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       c.c_custkey IN (SELECT c_custkey FROM accounts) AS in_snapshot,
       CASE WHEN c.c_custkey IN (SELECT c_custkey FROM last WHERE op = 'D') THEN 'deleted' ELSE 'live' END AS final_state
FROM ch c GROUP BY c.c_custkey
