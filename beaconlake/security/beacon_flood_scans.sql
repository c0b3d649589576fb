WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, bssid) AS uses
    FROM (SELECT DISTINCT scan_id, device_id, bssid FROM sensor_networks WHERE bssid <> '')
)
SELECT scan_id, heard.device_id, received_at, count(*) AS bssid_count,
       median(count(*)) OVER (PARTITION BY heard.device_id) AS median_count,
       count(*) FILTER (uses = 1) AS single_use_count
FROM heard
JOIN (SELECT DISTINCT * FROM bronze_scans) ON id = scan_id
GROUP BY scan_id, heard.device_id, received_at
QUALIFY bssid_count > 3 * median_count
