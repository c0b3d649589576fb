WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY scan_id) AS size
    FROM located_scans
    JOIN (SELECT DISTINCT scan_id, bssid FROM silver_networks WHERE bssid <> '') USING (scan_id)
)
SELECT a.scan_id AS scan_a, b.scan_id AS scan_b, window_start,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM heard a
JOIN heard b USING (window_start, bssid)
WHERE a.scan_id < b.scan_id AND a.device_id <> b.device_id
GROUP BY a.scan_id, b.scan_id, window_start, a.size, b.size
HAVING jaccard >= 0.5
