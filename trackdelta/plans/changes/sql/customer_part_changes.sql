WITH bought AS (
    SELECT DISTINCT year(o_orderdate)::INT AS snapshot_year, o_custkey AS custkey, l_partkey AS part
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey
    WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL AND l_partkey IS NOT NULL
), years AS (
    SELECT snapshot_year, lag(snapshot_year) OVER (ORDER BY snapshot_year) AS baseline_year
    FROM (SELECT DISTINCT snapshot_year FROM bought)
), bought_before AS (
    SELECT y.snapshot_year, custkey, part FROM years y JOIN bought b ON b.snapshot_year = y.baseline_year
)
SELECT snapshot_year, custkey,
       CASE WHEN count(o.part) = 0 THEN 'ADD' WHEN count(n.part) = 0 THEN 'DEL' ELSE 'CHG' END AS change_type,
       count(*) FILTER (o.part IS NULL) AS parts_added, count(*) FILTER (n.part IS NULL) AS parts_deleted
FROM bought n FULL JOIN bought_before o USING (snapshot_year, custkey, part)
GROUP BY ALL
HAVING parts_added + parts_deleted > 0
