WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY mac) AS size
    FROM (SELECT DISTINCT mac, scan_id FROM silver_stations WHERE mac <> '' AND scan_id IS NOT NULL)
)
SELECT a.mac AS mac_a, b.mac AS mac_b, count(*) AS shared_scans,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM heard a
JOIN heard b USING (scan_id)
WHERE a.mac < b.mac
GROUP BY a.mac, b.mac, a.size, b.size
HAVING shared_scans >= 5 AND jaccard >= 0.5
