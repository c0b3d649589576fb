SELECT count(network_scan) AS networks_table_count, count(device_id) AS scans_table_count,
       count(station_scan) AS stations_table_count
FROM (SELECT device_id FROM bronze_scans
      UNION ALL BY NAME SELECT scan_id AS network_scan FROM bronze_networks
      UNION ALL BY NAME SELECT scan_id AS station_scan FROM bronze_stations)
