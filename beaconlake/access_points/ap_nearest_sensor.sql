WITH ranked AS (
    SELECT bssid, device_id, avg(rssi) AS level,
           rank() OVER (PARTITION BY bssid ORDER BY sum(rssi) / count(*) DESC, device_id) AS place
    FROM sensor_networks
    WHERE bssid <> ''
    GROUP BY bssid, device_id
)
SELECT bssid, count(*) AS sensor_count,
       max(device_id) FILTER (place = 1) AS nearest_device,
       max(level) FILTER (place = 1) AS nearest_rssi,
       max(device_id) FILTER (place = 2) AS second_device,
       max(level) FILTER (place = 2) AS second_rssi
FROM ranked
GROUP BY bssid
