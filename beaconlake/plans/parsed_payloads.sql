SELECT payload_id, received_at, upload IS NOT NULL AS is_loaded,
       upload ->> 'device_id' AS device_id,
       json_extract(upload, '$.networks[*]') AS networks,
       json_extract(upload, '$.stations[*]') AS stations
FROM (SELECT DISTINCT payload_id, received_at,
             CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS upload
      FROM scan_payloads)
