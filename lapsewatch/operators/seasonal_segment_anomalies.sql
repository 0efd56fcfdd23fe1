WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_totalprice, o_orderdate, ingested_at FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
found AS (
  SELECT upper(trim(c_mktsegment, E' \t\n\r\f\v')) AS c_mktsegment, date_trunc('month', o_orderdate)::DATE AS month, sum(o_totalprice) AS revenue
  FROM cur JOIN accounts ON o_custkey = c_custkey WHERE o_orderdate < DATE '1999-01-01' GROUP BY ALL
),
months AS (
  SELECT c_mktsegment, unnest(generate_series(min(month), DATE '1998-12-01', INTERVAL 1 MONTH))::DATE AS month FROM found GROUP BY c_mktsegment
),
logged AS (
  SELECT m.c_mktsegment, m.month, coalesce(revenue, 0)::DECIMAL(38,2) AS revenue, ln(1 + greatest(coalesce(revenue, 0), 0)::DOUBLE) AS x
  FROM months m LEFT JOIN found f ON m.c_mktsegment IS NOT DISTINCT FROM f.c_mktsegment AND m.month = f.month
),
trended AS (
  SELECT *, median(x) OVER (PARTITION BY c_mktsegment ORDER BY month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS trend FROM logged
),
seasonal AS (SELECT *, median(x - trend) OVER (PARTITION BY c_mktsegment, month(month)) AS season FROM trended),
spread AS (SELECT *, x - trend - season AS rest, median(abs(x - trend - season)) OVER (PARTITION BY c_mktsegment) AS mad FROM seasonal),
scored AS (SELECT *, CASE WHEN mad >= 0.001 THEN round(rest / (1.4826 * mad), 4) END AS score FROM spread)
SELECT c_mktsegment, month, revenue, round(exp(trend + season) - 1, 2) AS expected_revenue, score,
       CASE WHEN score > 3.5 THEN 'high' WHEN score < -3.5 THEN 'low' END AS anomaly
FROM scored
