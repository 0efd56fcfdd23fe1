WITH ch AS (SELECT DISTINCT change_id, c_custkey, op, changed_at, c_name, c_mktsegment, c_nationkey, c_acctbal FROM account_changes),
ev AS (
  SELECT c_custkey, 'S' AS op, c_name, c_mktsegment, c_nationkey, c_acctbal, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id FROM accounts
  UNION ALL SELECT c_custkey, op, c_name, c_mktsegment, c_nationkey, c_acctbal, changed_at, change_id FROM ch
),
seq AS (SELECT *, lead(changed_at) OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS valid_to FROM ev),
hist AS (
  SELECT c_custkey, row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST)::INTEGER AS version,
         c_name, c_mktsegment, c_nationkey, c_acctbal, changed_at AS valid_from, valid_to, change_id
  FROM seq WHERE op <> 'D'
)
SELECT * FROM hist
