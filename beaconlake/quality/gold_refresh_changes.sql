WITH earlier AS (
    SELECT upper(trim(n.bssid, ' ')) AS bssid, nullif(trim(n.ssid, ' '), '') AS ssid,
           upper(trim(n.encryption, ' ')) AS encryption, n.channel, n.rssi,
           time_bucket(INTERVAL 30 MINUTE, n.received_at) AS window_start
    FROM (SELECT DISTINCT ON (scan_id, bssid) *
          FROM bronze_networks
          WHERE length(bssid) > 0 AND rssi >= -120 AND rssi <= 0 AND received_at < '2025-03-09'
          ORDER BY rssi DESC, id) n
), earlier_metrics AS (
    SELECT bssid, ssid, encryption, channel, window_start, ssid_bssid_count,
           -((-200 * sum(rssi) + count(*)) // (2 * count(*))) / 100 AS avg_rssi,
           min(rssi) AS min_rssi, max(rssi) AS max_rssi, count(*) AS scan_count,
           coalesce(ssid_bssid_count > 1, false) AS is_suspicious
    FROM (SELECT *, if(ssid IS NULL, NULL,
                       count(DISTINCT bssid) OVER (PARTITION BY ssid, window_start))
                    AS ssid_bssid_count
          FROM earlier)
    GROUP BY ALL
), builds AS (
    SELECT *, true AS is_old FROM earlier_metrics
    UNION ALL BY NAME
    SELECT *, false AS is_old FROM gold_network_metrics
)
SELECT bssid, ssid, encryption, channel, window_start,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_old) THEN 'removed' ELSE 'added' END
           AS change,
       max(scan_count) FILTER (is_old) AS old_scan_count,
       max(scan_count) FILTER (NOT is_old) AS new_scan_count,
       max(is_suspicious) FILTER (is_old) AS old_is_suspicious,
       max(is_suspicious) FILTER (NOT is_old) AS new_is_suspicious
FROM builds
GROUP BY ALL
HAVING count(*) = 1
    OR count(DISTINCT (avg_rssi, min_rssi, max_rssi, scan_count, ssid_bssid_count)) = 2
