WITH used AS (
    SELECT upper(trim(n.bssid, ' ')) AS bssid, scan_id, channel, received_at
    FROM bronze_networks n
    WHERE trim(n.bssid, ' ') <> '' AND scan_id IS NOT NULL AND rssi >= -120 AND rssi <= 0
      AND channel BETWEEN 1 AND 14
), marked AS (
    SELECT *, max(channel) OVER scan - min(channel) OVER scan >= 2 AS clashes
    FROM used
    WINDOW scan AS (PARTITION BY bssid, scan_id)
)
SELECT bssid, count(DISTINCT scan_id) FILTER (clashes) AS conflict_scan_count,
       count(DISTINCT scan_id) AS scan_count,
       list(DISTINCT channel ORDER BY channel) FILTER (clashes) AS channels,
       min(received_at) FILTER (clashes) AS first_seen,
       max(received_at) FILTER (clashes) AS last_seen
FROM marked
GROUP BY bssid
HAVING bool_or(clashes)
