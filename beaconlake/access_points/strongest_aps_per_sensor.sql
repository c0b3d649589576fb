WITH daily AS (
    SELECT device_id, CAST(received_at AS DATE) AS day, bssid,
           last(ssid ORDER BY received_at, id) FILTER (ssid IS NOT NULL) AS latest_ssid,
           sum(rssi) / count(*) AS avg_rssi, count(*) AS reading_count
    FROM sensor_networks
    WHERE bssid <> '' AND received_at IS NOT NULL
    GROUP BY ALL
)
SELECT device_id, day, CAST(rank() OVER loudness AS INT) AS position, bssid, latest_ssid AS ssid,
       avg_rssi, reading_count
FROM daily
WINDOW loudness AS (PARTITION BY device_id, day ORDER BY avg_rssi DESC, reading_count DESC, bssid)
QUALIFY position <= 5
