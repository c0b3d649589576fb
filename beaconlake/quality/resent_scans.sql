WITH scans AS (
    SELECT scan_id, device_id, received_at, to_json(networks) AS content, len(networks) AS entries
    FROM located_scans JOIN scan_network_lists USING (scan_id)
)
SELECT later.scan_id, later.device_id,
       first(earlier.scan_id ORDER BY earlier.received_at, earlier.scan_id) AS original_scan_id,
       later.entries AS entry_count
FROM scans later
JOIN scans earlier USING (device_id, content)
WHERE (earlier.received_at, earlier.scan_id) < (later.received_at, later.scan_id)
  AND earlier.received_at >= later.received_at - INTERVAL 120 SECOND
GROUP BY ALL
