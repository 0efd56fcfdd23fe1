WITH std AS (
  SELECT c_custkey, nullif(trim(c_name), '') AS c_name, upper(trim(c_mktsegment)) AS c_mktsegment,
         c_nationkey, c_acctbal, c_created_at,
         count(*) OVER (PARTITION BY c_custkey) AS n_key
  FROM accounts
),
r AS (
  SELECT std.*,
         CASE WHEN c_custkey IS NULL THEN 'null_key'
              WHEN n_key > 1 THEN 'duplicate_key'
              WHEN c_mktsegment IS NULL OR c_mktsegment NOT IN (SELECT segment_code FROM segment_ref WHERE active) THEN 'bad_segment'
         END AS reason
  FROM std
)
SELECT c_custkey, c_name, c_mktsegment, c_nationkey, c_acctbal, c_created_at, reason IS NULL AS valid, reason FROM r
