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
summary AS (
  SELECT as_of, c_mktsegment, count(*)::BIGINT AS churned_customers,
         CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(sum(total_revenue) * 100 AS HUGEINT) AS s_cents, count(total_revenue) AS n_valued,
         sum(days_since_last_order)::HUGEINT AS s_days
  FROM churned GROUP BY as_of, c_mktsegment
),
summary_out AS (
  SELECT as_of, c_mktsegment, churned_customers, revenue_at_risk,
         CASE WHEN n_valued = 0 THEN NULL ELSE (sign(s_cents) * ((2 * abs(s_cents) + n_valued) // (2 * n_valued)))::DECIMAL(38,0) * 0.01 END::DECIMAL(38,2) AS avg_customer_value,
         ((2 * s_days + churned_customers) // (2 * churned_customers))::BIGINT AS avg_days_silent,
         CASE WHEN sum(s_cents) OVER w IS NULL OR sum(s_cents) OVER w = 0 THEN NULL
              ELSE (sign(s_cents) * sign(sum(s_cents) OVER w) * ((20000 * abs(s_cents) + abs(sum(s_cents) OVER w)) // (2 * abs(sum(s_cents) OVER w))))::DECIMAL(38,0) * 0.01 END::DECIMAL(5,2) AS pct_of_total_risk
  FROM summary WINDOW w AS (PARTITION BY as_of)
),
hits AS (
  SELECT row_number() OVER (PARTITION BY as_of ORDER BY revenue_at_risk DESC NULLS FIRST, c_mktsegment NULLS FIRST) AS pos, * FROM summary_out
),
fired AS (
  SELECT as_of, pos, 1 AS k, c_mktsegment, 'risk_share' AS rule, pct_of_total_risk::DECIMAL(10,2) AS observed, 20.5::DECIMAL(10,2) AS threshold,
         'ALERT: ' || coalesce(c_mktsegment, 'NULL') || ' segment exceeds risk threshold at ' || pct_of_total_risk::VARCHAR || '% of total revenue at risk.' AS message
  FROM hits WHERE pct_of_total_risk > 20.5
  UNION ALL
  SELECT as_of, pos, 2, c_mktsegment, 'silence', avg_days_silent::DECIMAL(10,2), 510::DECIMAL(10,2),
         'ALERT: ' || coalesce(c_mktsegment, 'NULL') || ' customers have been silent for ' || avg_days_silent::VARCHAR || ' days on average - exceeds 510 day threshold.'
  FROM hits WHERE avg_days_silent > 510
),
alerts AS (
  SELECT as_of, c_mktsegment, rule FROM fired
  UNION ALL
  SELECT d.as_of, NULL, 'none' FROM dates d WHERE NOT EXISTS (SELECT 1 FROM fired f WHERE f.as_of = d.as_of)
),
tiers AS (SELECT as_of, churn_risk_tier, count(*) AS customers, sum(total_revenue) AS rev FROM churned GROUP BY 1, 2),
top AS (SELECT as_of, c_mktsegment, pct_of_total_risk FROM summary_out WHERE c_mktsegment IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY revenue_at_risk DESC NULLS LAST, c_mktsegment) = 1)
SELECT r.run_id, d.as_of,
       coalesce((SELECT sum(churned_customers) FROM summary_out s WHERE s.as_of = d.as_of), 0)::BIGINT AS churned_customers,
       (SELECT CAST(sum(revenue_at_risk) AS DECIMAL(38,2)) FROM summary_out s WHERE s.as_of = d.as_of) AS revenue_at_risk,
       (SELECT c_mktsegment FROM top WHERE top.as_of = d.as_of) AS top_segment,
       (SELECT pct_of_total_risk FROM top WHERE top.as_of = d.as_of) AS top_segment_pct,
       coalesce((SELECT sum(customers) FROM tiers t WHERE t.as_of = d.as_of AND churn_risk_tier = 'HIGH'), 0)::BIGINT AS high_risk_customers,
       CAST(coalesce((SELECT sum(rev) FROM tiers t WHERE t.as_of = d.as_of AND churn_risk_tier = 'HIGH'), 0) AS DECIMAL(38,2)) AS high_risk_revenue,
       (SELECT count(*) FROM alerts a WHERE a.as_of = d.as_of AND rule <> 'none')::BIGINT AS alert_count
FROM dates d JOIN report_schedule r ON r.as_of = d.as_of
