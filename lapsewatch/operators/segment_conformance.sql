SELECT a.c_mktsegment AS raw_value, upper(trim(a.c_mktsegment)) AS normalized, count(*)::BIGINT AS accounts,
       max(r.segment_code) AS mapped_code,
       CASE WHEN max(r.segment_code) IS NULL THEN 'unknown' WHEN bool_or(r.active) THEN 'active' ELSE 'retired' END AS status
FROM accounts a LEFT JOIN segment_ref r ON r.segment_code = upper(trim(a.c_mktsegment))
GROUP BY a.c_mktsegment
