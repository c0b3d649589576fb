WITH ranked AS (
    SELECT device_id, channel, rssi,
           100 * count(*) OVER (PARTITION BY device_id, channel ORDER BY rssi)
               // count(*) OVER (PARTITION BY device_id, channel) AS percent_covered
    FROM sensor_networks
)
SELECT device_id, channel, count(*) AS reading_count,
       min(rssi) FILTER (percent_covered >= 5) AS rssi_p05,
       min(rssi) FILTER (percent_covered >= 50) AS rssi_p50,
       min(rssi) FILTER (percent_covered >= 95) AS rssi_p95
FROM ranked
GROUP BY ALL
