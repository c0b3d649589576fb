WITH marked AS (
    SELECT *, lag(received_at) OVER (PARTITION BY device_id, mac ORDER BY received_at)
              >= received_at - INTERVAL 30 MINUTE AS continues
    FROM sensor_stations
    WHERE mac <> '' AND received_at IS NOT NULL
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY device_id, mac ORDER BY received_at) AS n
    FROM marked
)
SELECT device_id, mac, CAST(n AS INT) AS visit_number,
       min(received_at) AS visit_start, max(received_at) AS visit_end,
       (epoch_us(visit_end) - epoch_us(visit_start)) // 1000000 AS dwell_seconds,
       count(DISTINCT scan_id) AS scan_count, max(rssi) AS max_rssi
FROM numbered
GROUP BY device_id, mac, n
