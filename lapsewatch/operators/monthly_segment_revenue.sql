WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
m AS (
  SELECT upper(trim(a.c_mktsegment)) AS c_mktsegment, date_trunc('month', o.o_orderdate)::DATE AS month,
         count(*)::BIGINT AS orders, CAST(sum(o.o_totalprice) AS DECIMAL(38,2)) AS revenue
  FROM cur o JOIN accounts a ON a.c_custkey = o.o_custkey WHERE o.o_orderdate IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY c_mktsegment ORDER BY month) AS DECIMAL(38,2)) AS cumulative_revenue FROM m
