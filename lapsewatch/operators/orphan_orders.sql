WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
)
SELECT o_custkey, count(*)::BIGINT AS orders, CAST(sum(o_totalprice) AS DECIMAL(38,2)) AS revenue,
       min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date,
       o_custkey IN (SELECT c_custkey FROM account_changes WHERE op IN ('I', 'U')) AS resolved
FROM cur WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM accounts WHERE c_custkey IS NOT NULL)
GROUP BY o_custkey
