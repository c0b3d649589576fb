WITH windows AS (
    SELECT device_id, bssid, window_start, count(*) AS n, sum(rssi) AS total,
           sum(count(*)) OVER recent AS base_n, sum(sum(rssi)) OVER recent AS base_total
    FROM sensor_networks
    WHERE bssid <> '' AND window_start IS NOT NULL
    GROUP BY device_id, bssid, window_start
    WINDOW recent AS (PARTITION BY device_id, bssid ORDER BY window_start
                      ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
)
SELECT device_id, bssid, window_start, n AS reading_count, total / n AS avg_rssi,
       CAST(base_n AS BIGINT) AS baseline_count, base_total / base_n AS baseline_rssi
FROM windows
WHERE n >= 3 AND base_n >= 3 AND abs(total * base_n - base_total * n) >= 10 * n * base_n
