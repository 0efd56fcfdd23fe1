WITH cur AS (
  SELECT * FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, ingested_at, batch_no FROM order_headers WHERE ingested_at <= TIMESTAMP '1999-01-04 08:00:00')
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
)
SELECT c_custkey, c_name, c_mktsegment, total_orders, total_revenue, first_order_date, last_order_date, days_since_last_order FROM prof
