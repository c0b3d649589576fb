WITH fates AS (
    SELECT id, CAST(received_at AS DATE) AS day,
           CASE WHEN id IN (SELECT id FROM silver_networks) THEN 'kept'
                WHEN length(bssid) > 0 AND rssi >= -120 AND rssi <= 0 THEN 'beaten'
                ELSE 'invalid' END AS fate
    FROM bronze_networks
), metrics AS (
    SELECT CAST(window_start AS DATE) AS day, count(*) AS metric_rows, sum(scan_count) AS readings
    FROM gold_network_metrics
    GROUP BY ALL
)
SELECT f.day, count(*) AS bronze_rows, count(*) - count(DISTINCT id) AS repeated_rows,
       count(DISTINCT id) FILTER (fate = 'invalid') AS invalid_rows,
       count(DISTINCT id) FILTER (fate = 'beaten') AS superseded_rows,
       count(DISTINCT id) FILTER (fate = 'kept') AS silver_rows,
       coalesce(max(metric_rows), 0) AS gold_rows,
       CAST(coalesce(max(readings), 0) AS BIGINT) AS gold_scan_count
FROM fates f
LEFT JOIN metrics m ON m.day IS NOT DISTINCT FROM f.day
GROUP BY f.day
