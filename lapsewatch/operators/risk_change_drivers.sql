-- Each date's report is worked out alone; the cells of every set of attributes follow from the orders behind it.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1),
dates(side, day) AS (VALUES ('a', DATE '1998-06-29'), ('b', DATE '1998-12-28')),
placed AS (
    SELECT side, day, c_custkey, upper(trim(c_mktsegment, E' \t\n\r')) AS c_mktsegment, c_nationkey, o_orderstatus, o_totalprice AS p, o_orderdate AS d
    FROM cur JOIN accounts ON o_custkey = c_custkey JOIN dates ON o_orderdate <= day),
silent AS (SELECT side, c_custkey, day - max(d) AS days, sum(p) AS worth FROM placed GROUP BY side, day, c_custkey),
tiered AS (
    SELECT side, c_custkey, CASE WHEN days > 400 AND worth > 1500000 THEN 'HIGH' WHEN days BETWEEN 300 AND 400 AND worth > 1000000 THEN 'MEDIUM'
                                 ELSE 'LOW' END AS churn_risk_tier
    FROM silent WHERE days > 300),
cells AS (
    SELECT concat_ws('+', CASE WHEN grouping(c_mktsegment) = 0 THEN 'segment' END, CASE WHEN grouping(c_nationkey) = 0 THEN 'nation' END,
                     CASE WHEN grouping(churn_risk_tier) = 0 THEN 'tier' END, CASE WHEN grouping(o_orderstatus) = 0 THEN 'status' END) AS attributes,
           c_mktsegment, c_nationkey, churn_risk_tier, o_orderstatus,
           coalesce(sum(p) FILTER (side = 'a'), 0) AS revenue_a, coalesce(sum(p) FILTER (side = 'b'), 0) AS revenue_b
    FROM placed JOIN tiered USING (side, c_custkey)
    GROUP BY CUBE (c_mktsegment, c_nationkey, churn_risk_tier, o_orderstatus)),
changes AS (
    SELECT *, revenue_b - revenue_a AS change, (SELECT revenue_b - revenue_a FROM cells WHERE attributes = '') AS total FROM cells WHERE attributes <> ''),
ranked AS (
    SELECT *, row_number() OVER w AS cell_no, sum(change * sign(total)) OVER w - change * sign(total) AS before
    FROM changes
    WINDOW w AS (PARTITION BY attributes ORDER BY change * sign(total) DESC, c_mktsegment NULLS FIRST, c_nationkey NULLS FIRST,
                 churn_risk_tier NULLS FIRST, o_orderstatus NULLS FIRST ROWS UNBOUNDED PRECEDING))
SELECT attributes, cell_no::INT AS cell_no, c_mktsegment, c_nationkey, churn_risk_tier, o_orderstatus, revenue_a, revenue_b, change
FROM ranked WHERE before < 0.8 * abs(total)
