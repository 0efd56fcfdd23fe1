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
r AS (SELECT c_mktsegment, coalesce(total_revenue, 0) AS rev,
             row_number() OVER (PARTITION BY c_mktsegment ORDER BY coalesce(total_revenue, 0) DESC) AS rn,
             count(*) OVER (PARTITION BY c_mktsegment) AS n FROM churned),
g AS (SELECT c_mktsegment, max(n) AS n, ceil(max(n) / 10)::BIGINT AS k,
             CAST(sum(rev) FILTER (WHERE rn <= ceil(n / 10)) AS DECIMAL(38,2)) AS top, CAST(sum(rev) AS DECIMAL(38,2)) AS total,
             CAST(sum(rev) FILTER (WHERE rn <= ceil(n / 10)) * 100 AS HUGEINT) AS top_c, CAST(sum(rev) * 100 AS HUGEINT) AS total_c
      FROM r GROUP BY c_mktsegment)
SELECT c_mktsegment, n::BIGINT AS churned_customers, k AS top_customers, coalesce(top, 0)::DECIMAL(38,2) AS top_revenue, total AS segment_revenue,
       CASE WHEN total_c = 0 THEN NULL ELSE (((20000 * (coalesce(top_c, 0))::HUGEINT) + (total_c)) // (2 * (total_c)))::DECIMAL(38,0) * 0.01 END::DECIMAL(5,2) AS top_share_pct
FROM g
