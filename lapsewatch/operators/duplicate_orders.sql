SELECT o_orderkey, count(*)::BIGINT AS rows, count(DISTINCT ingested_at)::BIGINT AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT coalesce(o_totalprice::VARCHAR, '<null>')) > 1 AS price_changed,
       count(DISTINCT coalesce(o_orderstatus, '<null>')) > 1 AS status_changed
FROM order_headers GROUP BY o_orderkey HAVING count(*) > 1
