WITH readings AS (
    SELECT 'networks' AS source, id, scan_id, received_at FROM bronze_networks
    UNION
    SELECT 'stations', id, scan_id, received_at FROM bronze_stations
), lags AS (
    SELECT source, device_id, epoch_us(r.received_at) - epoch_us(s.received_at) AS micros,
           time_bucket(INTERVAL 30 MINUTE, r.received_at)
               <> time_bucket(INTERVAL 30 MINUTE, s.received_at) AS moved
    FROM readings r
    JOIN (SELECT DISTINCT * FROM bronze_scans) s ON s.id = r.scan_id
    WHERE micros IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY source, device_id ORDER BY micros) AS covered,
           count(*) OVER (PARTITION BY source, device_id) AS total
    FROM lags
)
SELECT source, device_id, count(*) AS row_count, count(*) FILTER (moved) AS other_window_count,
       count(*) FILTER (micros > 1800000000) AS over_30_minutes_count,
       max(micros) / 1e6 AS max_lag_seconds,
       min(micros) FILTER (100 * covered >= 99 * total) / 1e6 AS p99_lag_seconds
FROM ranked
GROUP BY ALL
