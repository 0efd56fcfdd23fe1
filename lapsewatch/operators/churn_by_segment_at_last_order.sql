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
ch AS (SELECT DISTINCT change_id, c_custkey, op, changed_at, c_name, c_mktsegment, c_nationkey, c_acctbal FROM account_changes),
ev AS (
  SELECT c_custkey, 'S' AS op, c_name, c_mktsegment, c_nationkey, c_acctbal, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id FROM accounts
  UNION ALL SELECT c_custkey, op, c_name, c_mktsegment, c_nationkey, c_acctbal, changed_at, change_id FROM ch
),
seq AS (SELECT *, lead(changed_at) OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS valid_to FROM ev),
hist AS (
  SELECT c_custkey, row_number() OVER (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST)::INTEGER AS version,
         c_name, c_mktsegment, c_nationkey, c_acctbal, changed_at AS valid_from, valid_to, change_id
  FROM seq WHERE op <> 'D'
),
churned2 AS (
  SELECT c.* REPLACE (coalesce((SELECT upper(trim(h.c_mktsegment)) FROM hist h WHERE h.c_custkey = c.c_custkey
        AND (h.valid_from IS NULL OR h.valid_from <= (c.last_order_date + 1)::TIMESTAMP)
        AND (h.valid_to IS NULL OR h.valid_to > (c.last_order_date + 1)::TIMESTAMP)),
      CASE WHEN EXISTS (SELECT 1 FROM hist h WHERE h.c_custkey = c.c_custkey
        AND (h.valid_from IS NULL OR h.valid_from <= (c.last_order_date + 1)::TIMESTAMP)
        AND (h.valid_to IS NULL OR h.valid_to > (c.last_order_date + 1)::TIMESTAMP)) THEN NULL ELSE c.c_mktsegment END) AS c_mktsegment)
  FROM churned c
),
summary AS (
  SELECT c_mktsegment, count(*)::BIGINT AS churned_customers,
         CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue_at_risk,
         CAST(sum(total_revenue) * 100 AS HUGEINT) AS s_cents, count(total_revenue) AS n_valued,
         sum(days_since_last_order)::HUGEINT AS s_days
  FROM churned2 GROUP BY c_mktsegment
),
summary_out AS (
  SELECT c_mktsegment, churned_customers, revenue_at_risk,
         CASE WHEN n_valued = 0 THEN NULL ELSE (sign(s_cents) * ((2 * abs(s_cents) + n_valued) // (2 * n_valued)))::DECIMAL(38,0) * 0.01 END::DECIMAL(38,2) AS avg_customer_value,
         ((2 * s_days + churned_customers) // (2 * churned_customers))::BIGINT AS avg_days_silent,
         CASE WHEN sum(s_cents) OVER () IS NULL OR sum(s_cents) OVER () = 0 THEN NULL
              ELSE (sign(s_cents) * sign(sum(s_cents) OVER ()) * ((20000 * abs(s_cents) + abs(sum(s_cents) OVER ())) // (2 * abs(sum(s_cents) OVER ()))))::DECIMAL(38,0) * 0.01 END::DECIMAL(5,2) AS pct_of_total_risk
  FROM summary
)
SELECT * FROM summary_out
