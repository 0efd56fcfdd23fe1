WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
d AS (SELECT DISTINCT o_custkey, o_orderdate FROM cur WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
g AS (SELECT *, o_orderdate - lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS gap FROM d)
SELECT o_custkey, count(*)::BIGINT AS order_days, ((max(o_orderdate) - min(o_orderdate)) / (count(*) - 1))::DOUBLE AS mean_gap_days,
       max(gap)::BIGINT AS max_gap_days, arg_max(gap, o_orderdate)::BIGINT AS last_gap_days
FROM g GROUP BY o_custkey HAVING count(*) >= 2
