WITH entries AS (
    SELECT payload_id, 'network' AS kind, device_id, received_at, unnest(networks) AS entry,
           generate_subscripts(networks, 1) AS place
    FROM parsed_payloads
    UNION ALL
    SELECT payload_id, 'station', device_id, received_at, unnest(stations),
           generate_subscripts(stations, 1)
    FROM parsed_payloads
)
SELECT payload_id, if(is_loaded, 'scan', 'rejected') AS kind, 0 AS position, device_id, received_at,
       NULL AS address, NULL AS ssid, NULL AS rssi, NULL AS channel, NULL AS encryption
FROM parsed_payloads
UNION ALL
SELECT payload_id, kind, CAST(place AS INT), device_id, received_at,
       entry ->> if(kind = 'network', 'bssid', 'mac'),
       if(kind = 'network', entry ->> 'ssid', NULL),
       if(json_type(entry, 'rssi') LIKE '%BIGINT', TRY_CAST(entry ->> 'rssi' AS INT), NULL),
       if(json_type(entry, 'channel') LIKE '%BIGINT', TRY_CAST(entry ->> 'channel' AS INT), NULL),
       if(kind = 'network', entry ->> 'encryption', NULL)
FROM entries
