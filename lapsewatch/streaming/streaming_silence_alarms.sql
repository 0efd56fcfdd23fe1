WITH landings AS (
  SELECT o_custkey, ingested_at, max(o_orderdate) AS last_date FROM order_headers
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL
),
-- The stream's last instant belongs to it.
stream_end AS (SELECT max(ingested_at) + INTERVAL 1 MICROSECOND AS ended_at FROM order_headers),
known AS (
  SELECT o_custkey, ingested_at AS from_time, lead(ingested_at) OVER w AS next_landing, max(last_date) OVER w AS last_date
  FROM landings WINDOW w AS (PARTITION BY o_custkey ORDER BY ingested_at)
),
-- The time in alarm between two landings of an account's orders.
silent AS (
  SELECT o_custkey, last_date, next_landing, greatest(from_time, CAST(last_date + 301 AS TIMESTAMP)) AS from_time,
         coalesce(next_landing, ended_at) AS to_time
  FROM known, stream_end WHERE greatest(from_time, CAST(last_date + 301 AS TIMESTAMP)) < coalesce(next_landing, ended_at)
),
marked AS (
  SELECT *, lag(to_time) OVER (PARTITION BY o_custkey ORDER BY from_time) IS DISTINCT FROM from_time AS begins FROM silent
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY o_custkey ORDER BY from_time) AS stretch FROM marked)
SELECT o_custkey, min(from_time) AS raised_at, min_by(last_date, from_time) AS last_order_date,
       CASE WHEN bool_and(next_landing IS NOT NULL) THEN max(to_time) END AS cancelled_at
FROM numbered GROUP BY o_custkey, stretch
