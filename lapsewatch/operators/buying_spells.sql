WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
known AS (SELECT * FROM cur WHERE o_orderdate <= DATE '1998-12-31' AND o_custkey IN (SELECT c_custkey FROM accounts)),
spell_starts AS (
  SELECT o_custkey, d, row_number() OVER (PARTITION BY o_custkey ORDER BY d)::INTEGER AS spell_no,
         lead(d) OVER (PARTITION BY o_custkey ORDER BY d) AS next_start
  FROM (SELECT DISTINCT o_custkey, o_orderdate AS d FROM known k
        WHERE NOT EXISTS (SELECT 1 FROM known p WHERE p.o_custkey = k.o_custkey
                          AND p.o_orderdate < k.o_orderdate AND p.o_orderdate >= k.o_orderdate - 300))
)
SELECT s.o_custkey, spell_no, d AS start_date, max(o_orderdate) AS end_date, count(*)::BIGINT AS orders,
       CAST(sum(o_totalprice) AS DECIMAL(38,2)) AS revenue,
       (coalesce(next_start, DATE '1998-12-31') - max(o_orderdate))::BIGINT AS silent_days,
       CASE WHEN next_start IS NOT NULL THEN 'returned'
            WHEN DATE '1998-12-31' - max(o_orderdate) > 300 THEN 'churned' ELSE 'active' END AS outcome
FROM spell_starts s JOIN known k ON k.o_custkey = s.o_custkey AND o_orderdate >= d AND (next_start IS NULL OR o_orderdate < next_start)
GROUP BY s.o_custkey, spell_no, d, next_start
