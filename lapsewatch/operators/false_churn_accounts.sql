WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers)
  QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1
),
prof AS (
  SELECT c_custkey, upper(trim(c_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS name, c_nationkey,
         CAST(sum(o_totalprice) AS DECIMAL(38,2)) AS total_revenue, max(o_orderdate) AS last_order_date,
         (DATE '1998-12-31' - max(o_orderdate))::BIGINT AS days
  FROM accounts JOIN cur ON o_custkey = c_custkey GROUP BY ALL
)
SELECT a.c_custkey, a.total_revenue, a.days, count(*)::BIGINT AS active_accounts,
       first(b.c_custkey ORDER BY b.last_order_date DESC, b.c_custkey) AS active_custkey,
       max(b.last_order_date) AS active_last_order_date
FROM prof a JOIN prof b ON a.name = b.name AND a.c_nationkey = b.c_nationkey AND a.name <> '' AND a.days > 300 AND b.days <= 300
GROUP BY ALL
