WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
p AS (
  SELECT o_custkey,
         count(*) FILTER (WHERE o_orderdate <= DATE '1998-06-29') AS n_a,
         max(o_orderdate) FILTER (WHERE o_orderdate <= DATE '1998-06-29') AS last_a,
         min(o_orderdate) FILTER (WHERE o_orderdate > DATE '1998-06-29' AND o_orderdate <= DATE '1998-12-28') AS return_date,
         count(*) FILTER (WHERE o_orderdate > DATE '1998-06-29' AND o_orderdate <= DATE '1998-12-28') AS orders_after,
         CAST(sum(o_totalprice) FILTER (WHERE o_orderdate > DATE '1998-06-29' AND o_orderdate <= DATE '1998-12-28') AS DECIMAL(38,2)) AS revenue_after
  FROM cur WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey
)
SELECT a.c_custkey, upper(trim(a.c_mktsegment)) AS c_mktsegment, (DATE '1998-06-29' - p.last_a)::BIGINT AS days_silent_at_a,
       p.return_date, p.orders_after::BIGINT AS orders_after, p.revenue_after
FROM p JOIN accounts a ON a.c_custkey = p.o_custkey
WHERE p.n_a >= 1 AND DATE '1998-06-29' - p.last_a > 300 AND p.orders_after >= 1
