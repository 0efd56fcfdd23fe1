WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
prof AS (
  SELECT c.c_custkey, c.c_name, upper(trim(c.c_mktsegment)) AS c_mktsegment, c.c_nationkey,
         count(o.o_orderkey)::BIGINT AS total_orders,
         CAST(sum(o.o_totalprice) AS DECIMAL(38,2)) AS total_revenue,
         min(o.o_orderdate) AS first_order_date,
         max(o.o_orderdate) AS last_order_date,
         CAST(DATE '1998-12-31' - max(o.o_orderdate) AS BIGINT) AS days_since_last_order
  FROM accounts c LEFT JOIN cur o ON o.o_custkey = c.c_custkey
  GROUP BY c.c_custkey, c.c_name, c.c_mktsegment, c.c_nationkey
),
churned AS (
  SELECT *, CASE WHEN days_since_last_order > 400 AND total_revenue > 1500000 THEN 'HIGH'
                 WHEN days_since_last_order BETWEEN 300 AND 400 AND total_revenue > 1000000 THEN 'MEDIUM'
                 ELSE 'LOW' END AS churn_risk_tier
  FROM prof WHERE total_orders >= 1 AND days_since_last_order > 300
),
d AS (SELECT DISTINCT o_custkey, o_orderdate FROM cur WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
g AS (SELECT o_custkey, count(*) AS order_days, ((max(o_orderdate) - min(o_orderdate)) / (count(*) - 1))::DOUBLE AS mean_gap_days
      FROM d GROUP BY o_custkey HAVING count(*) >= 3)
SELECT p.c_custkey, p.c_mktsegment, p.days_since_last_order, g.mean_gap_days,
       (p.days_since_last_order / g.mean_gap_days)::DOUBLE AS silence_ratio, g.order_days::BIGINT AS order_days, p.total_revenue
FROM prof p JOIN g ON g.o_custkey = p.c_custkey
WHERE p.total_orders >= 1 AND p.days_since_last_order BETWEEN 0 AND 300 AND p.days_since_last_order / g.mean_gap_days > 3
ORDER BY p.total_revenue DESC NULLS LAST, p.c_custkey
