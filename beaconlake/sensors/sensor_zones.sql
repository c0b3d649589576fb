WITH RECURSIVE links AS (
    SELECT unnest([device_a, device_b]) AS a, unnest([device_b, device_a]) AS b
    FROM sensor_overlap
    WHERE 10 * shared_count >= count_a + count_b - shared_count
), reach (device_id, other) AS (
    SELECT device_id, device_id FROM sensor_networks WHERE bssid <> ''
    UNION
    SELECT device_id, b FROM reach JOIN links ON a = other
)
SELECT device_id, min(other) AS zone_id, count(*) AS zone_size,
       (SELECT count(*) FROM links WHERE a = device_id) AS link_count
FROM reach
GROUP BY device_id
