WITH numbered AS (
    SELECT scan_id, device_id,
           rank() OVER (PARTITION BY device_id ORDER BY received_at, scan_id) AS n
    FROM located_scans
), hits AS (
    SELECT device_id, bssid, n,
           n - lag(n) OVER (PARTITION BY device_id, bssid ORDER BY n) - 1 AS missed
    FROM numbered
    JOIN (SELECT DISTINCT scan_id, bssid FROM silver_networks WHERE bssid <> '') USING (scan_id)
)
SELECT device_id, bssid, count(*) AS heard_scans, max(n) - min(n) + 1 AS span_scans,
       heard_scans / span_scans AS availability, coalesce(max(missed), 0) AS longest_miss
FROM hits
GROUP BY device_id, bssid
