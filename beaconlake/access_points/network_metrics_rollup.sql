WITH readings AS (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain
    FROM networks_windowed
    LEFT JOIN ssid_bssid_counts USING (ssid, window_start)
    WHERE received_at IS NOT NULL
)
SELECT bssid, grain,
       CASE grain WHEN 'hour' THEN time_bucket(INTERVAL 1 HOUR, received_at)
                  WHEN 'day' THEN time_bucket(INTERVAL 1 DAY, received_at) END AS period_start,
       count(*) AS scan_count, avg(rssi) AS avg_rssi, min(rssi) AS min_rssi, max(rssi) AS max_rssi,
       count(DISTINCT window_start) AS window_count,
       count(DISTINCT window_start) FILTER (bssid_count > 1) AS suspicious_window_count
FROM readings
GROUP BY ALL
