WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
p AS (
  SELECT upper(trim(a.c_mktsegment)) AS c_mktsegment, min(o.o_orderdate) AS f, max(o.o_orderdate) AS l
  FROM cur o JOIN accounts a ON a.c_custkey = o.o_custkey
  WHERE o.o_orderdate IS NOT NULL AND o.o_orderdate <= DATE '1998-12-31' GROUP BY a.c_custkey, a.c_mktsegment
),
e AS (SELECT c_mktsegment, CASE WHEN DATE '1998-12-31' - l > 300 THEN l - f ELSE DATE '1998-12-31' - f END AS t, DATE '1998-12-31' - l > 300 AS ev FROM p),
cells AS (SELECT c_mktsegment, t, count(*) AS n, count(*) FILTER (WHERE ev) AS events FROM e GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY c_mktsegment ORDER BY t DESC) AS at_risk FROM cells)
SELECT c_mktsegment, t::BIGINT AS t_days, at_risk::BIGINT AS at_risk, events::BIGINT AS events,
       product(1 - events / at_risk) OVER (PARTITION BY c_mktsegment ORDER BY t)::DOUBLE AS survival
FROM r WHERE events > 0
