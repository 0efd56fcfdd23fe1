WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
dates AS (SELECT DATE '1998-12-28' AS as_of UNION ALL SELECT DATE '1999-01-04'),
prof AS (
  SELECT d.as_of, c.c_custkey, upper(trim(c.c_mktsegment)) AS c_mktsegment,
         count(*) AS total_orders, CAST(sum(o.o_totalprice) AS DECIMAL(38,2)) AS total_revenue,
         CAST(d.as_of - max(o.o_orderdate) AS BIGINT) AS days_since_last_order
  FROM dates d JOIN cur o ON o.o_orderdate <= d.as_of
  JOIN accounts c ON o.o_custkey = c.c_custkey
  GROUP BY d.as_of, c.c_custkey, c.c_mktsegment
),
churned AS (
  SELECT *, CASE WHEN days_since_last_order > 400 AND total_revenue > 1500000 THEN 'HIGH'
                 WHEN days_since_last_order BETWEEN 300 AND 400 AND total_revenue > 1000000 THEN 'MEDIUM'
                 ELSE 'LOW' END AS churn_risk_tier
  FROM prof WHERE days_since_last_order > 300
),
s AS (SELECT as_of, c_mktsegment, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS rev FROM churned GROUP BY 1, 2),
a AS (SELECT * FROM s WHERE as_of = DATE '1998-12-28'),
b AS (SELECT * FROM s WHERE as_of = DATE '1999-01-04')
SELECT coalesce(a.c_mktsegment, b.c_mktsegment) AS c_mktsegment, a.n::BIGINT AS churned_a, b.n::BIGINT AS churned_b,
       a.rev AS revenue_a, b.rev AS revenue_b,
       (coalesce(b.n, 0) - coalesce(a.n, 0))::BIGINT AS delta_customers,
       CAST(coalesce(b.rev, 0) - coalesce(a.rev, 0) AS DECIMAL(38,2)) AS delta_revenue
FROM a FULL JOIN b ON a.c_mktsegment IS NOT DISTINCT FROM b.c_mktsegment
