WITH cur_k AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers WHERE ingested_at <= TIMESTAMP '1999-01-04 08:00:00')
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
prof_k AS (
  SELECT c.c_custkey, c.c_name, upper(trim(c.c_mktsegment)) AS c_mktsegment, c.c_nationkey,
         count(o.o_orderkey)::BIGINT AS total_orders,
         CAST(sum(o.o_totalprice) AS DECIMAL(38,2)) AS total_revenue,
         min(o.o_orderdate) AS first_order_date,
         max(o.o_orderdate) AS last_order_date,
         CAST(DATE '1998-12-31' - max(o.o_orderdate) AS BIGINT) AS days_since_last_order
  FROM accounts c LEFT JOIN cur_k o ON o.o_custkey = c.c_custkey
  GROUP BY c.c_custkey, c.c_name, c.c_mktsegment, c.c_nationkey
),
churned_k AS (
  SELECT *, CASE WHEN days_since_last_order > 400 AND total_revenue > 1500000 THEN 'HIGH'
                 WHEN days_since_last_order BETWEEN 300 AND 400 AND total_revenue > 1000000 THEN 'MEDIUM'
                 ELSE 'LOW' END AS churn_risk_tier
  FROM prof_k WHERE total_orders >= 1 AND days_since_last_order > 300
),
cur_f AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
prof_f AS (
  SELECT c.c_custkey, c.c_name, upper(trim(c.c_mktsegment)) AS c_mktsegment, c.c_nationkey,
         count(o.o_orderkey)::BIGINT AS total_orders,
         CAST(sum(o.o_totalprice) AS DECIMAL(38,2)) AS total_revenue,
         min(o.o_orderdate) AS first_order_date,
         max(o.o_orderdate) AS last_order_date,
         CAST(DATE '1998-12-31' - max(o.o_orderdate) AS BIGINT) AS days_since_last_order
  FROM accounts c LEFT JOIN cur_f o ON o.o_custkey = c.c_custkey
  GROUP BY c.c_custkey, c.c_name, c.c_mktsegment, c.c_nationkey
),
churned_f AS (
  SELECT *, CASE WHEN days_since_last_order > 400 AND total_revenue > 1500000 THEN 'HIGH'
                 WHEN days_since_last_order BETWEEN 300 AND 400 AND total_revenue > 1000000 THEN 'MEDIUM'
                 ELSE 'LOW' END AS churn_risk_tier
  FROM prof_f WHERE total_orders >= 1 AND days_since_last_order > 300
),
sk AS (SELECT c_mktsegment, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS rev FROM churned_k GROUP BY 1),
sf AS (SELECT c_mktsegment, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS rev FROM churned_f GROUP BY 1)
SELECT coalesce(sk.c_mktsegment, sf.c_mktsegment) AS c_mktsegment, sk.n::BIGINT AS churned_known, sf.n::BIGINT AS churned_final,
       sk.rev AS revenue_known, sf.rev AS revenue_final, CAST(coalesce(sf.rev, 0) - coalesce(sk.rev, 0) AS DECIMAL(38,2)) AS revenue_change
FROM sk FULL JOIN sf ON sk.c_mktsegment IS NOT DISTINCT FROM sf.c_mktsegment
