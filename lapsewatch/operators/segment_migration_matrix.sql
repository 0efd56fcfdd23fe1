WITH quarters AS (
  SELECT unnest(generate_series(date_trunc('quarter', (SELECT min(changed_at) FROM account_changes)),
                                (SELECT max(changed_at) FROM account_changes), INTERVAL 3 MONTH)) AS q
),
instants AS (SELECT q AS t FROM quarters UNION SELECT q + INTERVAL 3 MONTH FROM quarters),
ev AS (
  SELECT c_custkey, 'S' AS op, c_mktsegment, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id FROM accounts
  UNION ALL
  SELECT DISTINCT c_custkey, op, c_mktsegment, changed_at, change_id FROM account_changes
),
state AS (
  SELECT t, c_custkey, op, upper(trim(c_mktsegment)) AS segment
  FROM instants JOIN ev ON changed_at IS NULL OR changed_at < t
  QUALIFY row_number() OVER (PARTITION BY t, c_custkey ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
)
SELECT a.t::DATE AS quarter, a.segment AS from_segment, b.segment AS to_segment, count(*)::BIGINT AS accounts
FROM quarters JOIN state a ON a.t = q JOIN state b ON b.t = q + INTERVAL 3 MONTH AND a.c_custkey = b.c_custkey
WHERE a.op <> 'D' AND b.op <> 'D' AND a.segment IS DISTINCT FROM b.segment
GROUP BY ALL
