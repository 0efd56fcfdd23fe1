WITH d AS (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers),
v AS (SELECT o_orderkey, count(DISTINCT ingested_at)::BIGINT AS versions FROM order_headers GROUP BY o_orderkey),
cur AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1),
r AS (
  SELECT cur.*, v.versions,
         CASE WHEN cur.o_custkey IS NULL THEN 'null_customer'
              WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.c_custkey = cur.o_custkey) THEN 'unknown_customer'
              WHEN cur.o_orderdate IS NULL THEN 'null_date'
              WHEN cur.o_totalprice IS NULL THEN 'null_price' END AS reason
  FROM cur JOIN v USING (o_orderkey)
)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no, versions,
       reason IS NULL AS valid, reason
FROM r
