WITH heard AS (
    SELECT *, min(window_start) OVER (PARTITION BY device_id, mac) AS first_window
    FROM located_scans
    LEFT JOIN (SELECT scan_id, mac FROM silver_stations WHERE mac <> '') USING (scan_id)
)
SELECT device_id, window_start, count(DISTINCT scan_id) AS scan_count,
       count(DISTINCT mac) AS station_count,
       count(DISTINCT mac) FILTER (substr(mac, 2, 1) IN ('2', '6', 'A', 'E')) AS randomized_count,
       count(DISTINCT mac) FILTER (window_start = first_window) AS new_count
FROM heard
GROUP BY ALL
