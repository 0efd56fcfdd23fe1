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
tiers AS (
  SELECT c_mktsegment, churn_risk_tier, count(*)::BIGINT AS customers, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue_at_risk
  FROM churned GROUP BY 1, 2
)
SELECT c_mktsegment,
       coalesce(max(customers) FILTER (WHERE churn_risk_tier = 'HIGH'), 0)::BIGINT AS high_customers,
       coalesce(max(customers) FILTER (WHERE churn_risk_tier = 'MEDIUM'), 0)::BIGINT AS medium_customers,
       coalesce(max(customers) FILTER (WHERE churn_risk_tier = 'LOW'), 0)::BIGINT AS low_customers,
       CASE WHEN count(*) FILTER (WHERE churn_risk_tier = 'HIGH') = 0 THEN 0 ELSE max(revenue_at_risk) FILTER (WHERE churn_risk_tier = 'HIGH') END::DECIMAL(38,2) AS high_revenue,
       CASE WHEN count(*) FILTER (WHERE churn_risk_tier = 'MEDIUM') = 0 THEN 0 ELSE max(revenue_at_risk) FILTER (WHERE churn_risk_tier = 'MEDIUM') END::DECIMAL(38,2) AS medium_revenue,
       CASE WHEN count(*) FILTER (WHERE churn_risk_tier = 'LOW') = 0 THEN 0 ELSE max(revenue_at_risk) FILTER (WHERE churn_risk_tier = 'LOW') END::DECIMAL(38,2) AS low_revenue
FROM tiers GROUP BY c_mktsegment
