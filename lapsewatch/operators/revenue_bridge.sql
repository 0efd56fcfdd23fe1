-- Every account meets every pair of successive years; what it bought in each decides the column.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1),
placed AS (
    SELECT c_custkey, upper(trim(c_mktsegment, E' \t\n\r')) AS s, year(o_orderdate) AS y, o_totalprice AS p
    FROM cur JOIN accounts ON o_custkey = c_custkey WHERE o_orderdate <= DATE '1998-12-31'),
years AS (SELECT unnest(generate_series((SELECT min(y) FROM placed), 1998)) AS year),
pairs AS (
    SELECT year, s, c_custkey, coalesce(sum(p) FILTER (y = year - 1), 0) AS opening, coalesce(sum(p) FILTER (y = year), 0) AS closing,
           bool_or(y = year - 1) AS before, bool_or(y = year) AS now, bool_or(y < year) AS ever
    FROM years JOIN placed ON y <= year GROUP BY ALL HAVING before OR now),
sums AS (
    SELECT year, s AS c_mktsegment, sum(opening) AS o,
           coalesce(sum(closing) FILTER (now AND NOT ever), 0) AS n,
           coalesce(sum(closing) FILTER (now AND ever AND NOT before), 0) AS r,
           coalesce(sum(closing - opening) FILTER (now AND before AND closing > opening), 0) AS g,
           coalesce(sum(closing - opening) FILTER (now AND before AND closing < opening), 0) AS k,
           coalesce(-sum(opening) FILTER (before AND NOT now), 0) AS l, sum(closing) AS c
    FROM pairs GROUP BY ALL)
SELECT year::INT AS year, c_mktsegment, o AS opening_revenue, n AS new_revenue, r AS returned_revenue, g AS growth_revenue,
       k AS shrinkage_revenue, l AS lost_revenue, c AS closing_revenue,
       CASE WHEN o <> 0 THEN round((100 * (o + g + k + l))::DOUBLE / o::DOUBLE, 2)::DECIMAL(38, 2) END AS retained_pct
FROM sums
