SELECT batch_no, count(*)::BIGINT AS rows, count(o_orderdate)::BIGINT AS dated_rows,
       count(*) FILTER (WHERE o_orderdate IS NOT NULL AND epoch(ingested_at) - epoch(o_orderdate::TIMESTAMP) > 604800)::BIGINT AS late_rows,
       max(ingested_at::DATE - o_orderdate)::BIGINT AS max_lag_days
FROM order_headers GROUP BY batch_no ORDER BY batch_no
