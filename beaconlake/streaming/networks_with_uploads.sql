SELECT * REPLACE (CAST(scan_id AS VARCHAR) AS scan_id) FROM main.bronze_networks
UNION ALL
SELECT position, 'upload ' || payload_id, ssid, address, rssi, channel, encryption, received_at
FROM payload_ingest WHERE kind = 'network'
