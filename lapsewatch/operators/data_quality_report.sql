WITH codes AS (SELECT segment_code FROM segment_ref WHERE active),
dup AS (SELECT c_custkey FROM accounts WHERE c_custkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
a AS (SELECT count(*) AS total,
        count(*) FILTER (WHERE c_custkey IS NULL) AS null_key,
        count(*) FILTER (WHERE c_custkey IN (SELECT c_custkey FROM dup)) AS duplicate_key,
        count(*) FILTER (WHERE c_mktsegment IS NULL) AS null_segment,
        count(*) FILTER (WHERE c_mktsegment IS NOT NULL AND upper(trim(c_mktsegment)) NOT IN (SELECT segment_code FROM codes)) AS unknown_segment,
        count(*) FILTER (WHERE nullif(trim(c_name), '') IS NULL) AS null_name
      FROM accounts),
o AS (SELECT count(*) AS total,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS exact_repeat,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) - count(DISTINCT o_orderkey) AS superseded,
        count(*) FILTER (WHERE o_custkey IS NULL) AS null_customer,
        count(*) FILTER (WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM accounts WHERE c_custkey IS NOT NULL)) AS unknown_customer,
        count(*) FILTER (WHERE o_orderdate IS NULL) AS null_date,
        count(*) FILTER (WHERE o_totalprice IS NULL) AS null_price,
        count(*) FILTER (WHERE o_orderdate IS NOT NULL AND epoch(ingested_at) - epoch(o_orderdate::TIMESTAMP) > 604800) AS late
      FROM order_headers),
fi AS (SELECT c_custkey, min((changed_at, change_id)) AS first_i FROM account_changes WHERE op = 'I' GROUP BY 1),
c AS (SELECT count(*) AS total,
        count(*) - count(DISTINCT change_id) AS exact_repeat,
        count(*) FILTER (WHERE ch.op IN ('U', 'D') AND ch.c_custkey NOT IN (SELECT c_custkey FROM accounts WHERE c_custkey IS NOT NULL)
                         AND (fi.first_i IS NULL OR (ch.changed_at, ch.change_id) < fi.first_i)) AS orphan_update
      FROM account_changes ch LEFT JOIN fi ON fi.c_custkey = ch.c_custkey)
SELECT 'accounts' AS table_name, k AS check_name, v::BIGINT AS failing_rows, total::BIGINT AS total_rows
FROM a, (VALUES ('null_key'), ('duplicate_key'), ('null_segment'), ('unknown_segment'), ('null_name')) t(k),
     LATERAL (SELECT CASE k WHEN 'null_key' THEN a.null_key WHEN 'duplicate_key' THEN a.duplicate_key WHEN 'null_segment' THEN a.null_segment
                            WHEN 'unknown_segment' THEN a.unknown_segment ELSE a.null_name END AS v)
UNION ALL
SELECT 'order_headers', k, v::BIGINT, total::BIGINT
FROM o, (VALUES ('exact_repeat'), ('superseded'), ('null_customer'), ('unknown_customer'), ('null_date'), ('null_price'), ('late')) t(k),
     LATERAL (SELECT CASE k WHEN 'exact_repeat' THEN o.exact_repeat WHEN 'superseded' THEN o.superseded WHEN 'null_customer' THEN o.null_customer
                            WHEN 'unknown_customer' THEN o.unknown_customer WHEN 'null_date' THEN o.null_date WHEN 'null_price' THEN o.null_price
                            ELSE o.late END AS v)
UNION ALL
SELECT 'account_changes', k, v::BIGINT, total::BIGINT
FROM c, (VALUES ('exact_repeat'), ('orphan_update')) t(k),
     LATERAL (SELECT CASE k WHEN 'exact_repeat' THEN c.exact_repeat ELSE c.orphan_update END AS v)
