WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
p AS (
  SELECT o_custkey,
         count(*) FILTER (WHERE o_orderdate <= DATE '1998-06-29') AS n_a,
         sum(o_totalprice) FILTER (WHERE o_orderdate <= DATE '1998-06-29') AS rev_a,
         DATE '1998-06-29' - max(o_orderdate) FILTER (WHERE o_orderdate <= DATE '1998-06-29') AS days_a,
         count(*) FILTER (WHERE o_orderdate <= DATE '1998-12-28') AS n_b,
         sum(o_totalprice) FILTER (WHERE o_orderdate <= DATE '1998-12-28') AS rev_b,
         DATE '1998-12-28' - max(o_orderdate) FILTER (WHERE o_orderdate <= DATE '1998-12-28') AS days_b
  FROM cur WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey
),
s AS (
  SELECT CASE WHEN n_a = 0 THEN 'NEW' WHEN days_a > 300 THEN
           CASE WHEN days_a > 400 AND rev_a > 1500000 THEN 'HIGH' WHEN days_a BETWEEN 300 AND 400 AND rev_a > 1000000 THEN 'MEDIUM' ELSE 'LOW' END
         ELSE 'ACTIVE' END AS from_state,
         CASE WHEN days_b > 300 THEN
           CASE WHEN days_b > 400 AND rev_b > 1500000 THEN 'HIGH' WHEN days_b BETWEEN 300 AND 400 AND rev_b > 1000000 THEN 'MEDIUM' ELSE 'LOW' END
         ELSE 'ACTIVE' END AS to_state
  FROM p JOIN accounts a ON a.c_custkey = p.o_custkey WHERE n_b >= 1
)
SELECT from_state, to_state, count(*)::BIGINT AS accounts FROM s GROUP BY 1, 2
