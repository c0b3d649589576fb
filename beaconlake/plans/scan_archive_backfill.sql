SELECT strftime(time_bucket(INTERVAL 30 MINUTE, received_at) + INTERVAL 30 MINUTE,
                '%Y/%m/%d/%H-%M.json') AS archive_key,
       CAST(scan_id AS VARCHAR) AS scan_id, device_id,
       len(networks) AS network_count, len(stations) AS station_count
FROM nested_scans
