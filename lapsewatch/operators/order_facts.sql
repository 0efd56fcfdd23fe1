WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
ev AS (
  SELECT c_custkey, 'S' AS op, c_mktsegment, c_nationkey, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id FROM accounts
  UNION ALL
  SELECT DISTINCT c_custkey, op, c_mktsegment, c_nationkey, changed_at, change_id FROM account_changes
),
seq AS (SELECT *, lead(changed_at) OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS valid_to FROM ev),
hist AS (
  SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST)::INTEGER AS version
  FROM seq WHERE op <> 'D'
)
SELECT o_orderkey, o_custkey, o_orderdate, o_orderstatus, o_totalprice, h.version, upper(trim(h.c_mktsegment)), h.c_nationkey
FROM cur LEFT JOIN hist h ON h.c_custkey = o_custkey
  AND (h.changed_at IS NULL OR h.changed_at <= (o_orderdate + 1)::TIMESTAMP)
  AND (h.valid_to IS NULL OR h.valid_to > (o_orderdate + 1)::TIMESTAMP)
  AND o_orderdate IS NOT NULL
