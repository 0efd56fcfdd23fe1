WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
)
SELECT o_orderdate, count(DISTINCT o_custkey)::BIGINT AS active_customers, count(*)::BIGINT AS orders,
       CAST(sum(o_totalprice) AS DECIMAL(38,2)) AS revenue
FROM cur WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL GROUP BY o_orderdate
