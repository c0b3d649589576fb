WITH pairs AS (
    SELECT suspect.*, rival.bssid AS rival_bssid,
           max(rival.rssi) OVER (PARTITION BY suspect.id) AS rival_rssi
    FROM silver_networks suspect
    JOIN silver_networks rival USING (scan_id, ssid)
    WHERE suspect.is_open_network AND left(rival.encryption, 3) IN ('WEP', 'WPA')
      AND suspect.bssid <> rival.bssid AND suspect.bssid <> '' AND rival.bssid <> ''
)
SELECT ssid, bssid, count(DISTINCT scan_id) AS scan_count,
       count(DISTINCT scan_id) FILTER (rssi > rival_rssi) AS stronger_scan_count,
       count(DISTINCT rival_bssid) AS rival_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM pairs
GROUP BY ALL
