WITH pauses AS (
    SELECT device_id, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at)
               AS micros
    FROM located_scans
)
SELECT device_id, silent_since, resumed_at, micros // 1000000 AS silent_seconds
FROM pauses
WHERE micros > 1800000000
