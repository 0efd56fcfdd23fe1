WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
dates AS (SELECT DISTINCT as_of FROM report_schedule),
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
seq AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS prev_as_of FROM dates)
SELECT s.as_of, s.prev_as_of,
       (SELECT count(*) FROM churned c WHERE c.as_of = s.as_of)::BIGINT AS churned_customers,
       (SELECT count(*) FROM churned c WHERE c.as_of = s.as_of AND NOT EXISTS (SELECT 1 FROM churned p WHERE p.as_of = s.prev_as_of AND p.c_custkey = c.c_custkey))::BIGINT AS newly_churned,
       (SELECT count(*) FROM churned p WHERE p.as_of = s.prev_as_of AND NOT EXISTS (SELECT 1 FROM churned c WHERE c.as_of = s.as_of AND p.c_custkey = c.c_custkey))::BIGINT AS returned
FROM seq s WHERE s.prev_as_of IS NOT NULL ORDER BY s.as_of
