SELECT payload_id, received_at, if(is_loaded, 'loaded', 'rejected') AS status, device_id,
       len(networks) AS network_count, len(stations) AS station_count
FROM parsed_payloads
