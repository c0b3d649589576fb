WITH marked AS (
    SELECT *, lag(received_at) OVER (PARTITION BY mac ORDER BY received_at)
              >= received_at - INTERVAL 30 MINUTE AS continues
    FROM station_sightings
), placed AS (
    SELECT *, max(if(continues, NULL, received_at)) OVER (PARTITION BY mac ORDER BY received_at)
              AS first_seen
    FROM marked
)
SELECT mac, first_seen, max(received_at) AS last_seen, count(DISTINCT scan_id) AS scan_count,
       max(rssi) AS max_rssi
FROM placed
GROUP BY ALL
