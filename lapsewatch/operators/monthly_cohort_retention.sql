WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
act AS (SELECT DISTINCT o.o_custkey, date_trunc('month', o.o_orderdate)::DATE AS month FROM cur o JOIN accounts a ON a.c_custkey = o.o_custkey WHERE o.o_orderdate IS NOT NULL),
coh AS (SELECT o_custkey, min(month) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
grid AS (SELECT s.cohort_month, s.cohort_size, g.month::DATE AS month FROM sizes s,
         LATERAL generate_series(s.cohort_month, (SELECT max(month) FROM act), INTERVAL 1 MONTH) g(month)),
cells AS (SELECT c.cohort_month, a.month, count(*) AS n FROM act a JOIN coh c USING (o_custkey) GROUP BY 1, 2)
SELECT g.cohort_month, datediff('month', g.cohort_month, g.month)::INTEGER AS month_offset, g.cohort_size::BIGINT AS cohort_size,
       coalesce(c.n, 0)::BIGINT AS active_customers,
       (((20000 * (coalesce(c.n, 0))::HUGEINT) + (g.cohort_size)) // (2 * (g.cohort_size)))::DECIMAL(38,0) * 0.01::DECIMAL(5,2) AS retention_pct
FROM grid g LEFT JOIN cells c ON c.cohort_month = g.cohort_month AND c.month = g.month
