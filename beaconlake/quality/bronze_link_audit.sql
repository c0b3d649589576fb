WITH mentions AS (
    SELECT id AS scan_id, device_id, id AS own_id FROM bronze_scans
    UNION ALL BY NAME SELECT scan_id, id AS network_id FROM bronze_networks
    UNION ALL BY NAME SELECT scan_id, id AS station_id FROM bronze_stations
)
SELECT scan_id, count(own_id) > 0 AS has_scan, max(device_id) AS device_id,
       count(DISTINCT network_id) AS network_rows, count(DISTINCT station_id) AS station_rows
FROM mentions
GROUP BY scan_id
HAVING NOT has_scan OR network_rows = 0 OR station_rows = 0
