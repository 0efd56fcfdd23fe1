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
summary AS (
  SELECT c_mktsegment, count(*)::BIGINT AS churned_customers,
         CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(sum(total_revenue) * 100 AS HUGEINT) AS s_cents, count(total_revenue) AS n_valued,
         sum(days_since_last_order)::HUGEINT AS s_days
  FROM churned GROUP BY c_mktsegment
),
summary_out AS (
  SELECT c_mktsegment, churned_customers, revenue_at_risk,
         CASE WHEN n_valued = 0 THEN NULL ELSE (sign(s_cents) * ((2 * abs(s_cents) + n_valued) // (2 * n_valued)))::DECIMAL(38,0) * 0.01 END::DECIMAL(38,2) AS avg_customer_value,
         ((2 * s_days + churned_customers) // (2 * churned_customers))::BIGINT AS avg_days_silent,
         CASE WHEN sum(s_cents) OVER () IS NULL OR sum(s_cents) OVER () = 0 THEN NULL
              ELSE (sign(s_cents) * sign(sum(s_cents) OVER ()) * ((20000 * abs(s_cents) + abs(sum(s_cents) OVER ())) // (2 * abs(sum(s_cents) OVER ()))))::DECIMAL(38,0) * 0.01 END::DECIMAL(5,2) AS pct_of_total_risk
  FROM summary
),
hits AS (
  SELECT row_number() OVER (ORDER BY revenue_at_risk DESC NULLS FIRST, c_mktsegment NULLS FIRST) AS pos, * FROM summary_out
),
fired AS (
  SELECT pos, 1 AS k, c_mktsegment, 'risk_share' AS rule, pct_of_total_risk::DECIMAL(10,2) AS observed, 20.5::DECIMAL(10,2) AS threshold,
         'ALERT: ' || coalesce(c_mktsegment, 'NULL') || ' segment exceeds risk threshold at ' || pct_of_total_risk::VARCHAR || '% of total revenue at risk.' AS message
  FROM hits WHERE pct_of_total_risk > 20.5
  UNION ALL
  SELECT pos, 2, c_mktsegment, 'silence', avg_days_silent::DECIMAL(10,2), 510::DECIMAL(10,2),
         'ALERT: ' || coalesce(c_mktsegment, 'NULL') || ' customers have been silent for ' || avg_days_silent::VARCHAR || ' days on average - exceeds 510 day threshold.'
  FROM hits WHERE avg_days_silent > 510
),
alerts AS (
  SELECT row_number() OVER (ORDER BY pos, k)::BIGINT AS alert_no, c_mktsegment, rule, observed, threshold, message FROM fired
  UNION ALL
  SELECT 1::BIGINT, NULL, 'none', NULL, NULL, 'No anomalies detected. All segments within normal parameters.'
  WHERE NOT EXISTS (SELECT 1 FROM fired)
)
SELECT count(*) FILTER (WHERE rule <> 'none')::BIGINT AS alert_count, string_agg(message, chr(10) ORDER BY alert_no) AS digest FROM alerts
