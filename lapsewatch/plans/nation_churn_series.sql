WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
dates AS (SELECT DISTINCT as_of FROM report_schedule),
prof AS (
  SELECT d.as_of, c.c_custkey, c.c_nationkey,
         count(*) AS total_orders, CAST(sum(o.o_totalprice) AS DECIMAL(38,2)) AS total_revenue,
         CAST(d.as_of - max(o.o_orderdate) AS BIGINT) AS days_since_last_order
  FROM dates d JOIN cur o ON o.o_orderdate <= d.as_of
  JOIN accounts c ON o.o_custkey = c.c_custkey
  GROUP BY d.as_of, c.c_custkey, c.c_nationkey
),
churned AS (
  SELECT *, CASE WHEN days_since_last_order > 400 AND total_revenue > 1500000 THEN 'HIGH'
                 WHEN days_since_last_order BETWEEN 300 AND 400 AND total_revenue > 1000000 THEN 'MEDIUM'
                 ELSE 'LOW' END AS churn_risk_tier
  FROM prof WHERE days_since_last_order > 300
),
summary AS (
  SELECT as_of, c_nationkey, count(*)::BIGINT AS churned_customers,
         CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(sum(total_revenue) * 100 AS HUGEINT) AS s_cents, count(total_revenue) AS n_valued,
         sum(days_since_last_order)::HUGEINT AS s_days
  FROM churned GROUP BY as_of, c_nationkey
),
summary_out AS (
  SELECT as_of, c_nationkey, churned_customers, revenue_at_risk,
         CASE WHEN n_valued = 0 THEN NULL ELSE (sign(s_cents) * ((2 * abs(s_cents) + n_valued) // (2 * n_valued)))::DECIMAL(38,0) * 0.01 END::DECIMAL(38,2) AS avg_customer_value,
         ((2 * s_days + churned_customers) // (2 * churned_customers))::BIGINT AS avg_days_silent,
         CASE WHEN sum(s_cents) OVER w IS NULL OR sum(s_cents) OVER w = 0 THEN NULL
              ELSE (sign(s_cents) * sign(sum(s_cents) OVER w) * ((20000 * abs(s_cents) + abs(sum(s_cents) OVER w)) // (2 * abs(sum(s_cents) OVER w))))::DECIMAL(38,0) * 0.01 END::DECIMAL(5,2) AS pct_of_total_risk
  FROM summary WINDOW w AS (PARTITION BY as_of)
)
SELECT * FROM summary_out
