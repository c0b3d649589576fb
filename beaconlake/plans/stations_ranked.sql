WITH valid AS (
    SELECT DISTINCT * FROM bronze_stations WHERE length(mac) > 0 AND rssi >= -120 AND rssi <= 0
)
SELECT s.id, s.scan_id, upper(trim(s.mac, ' ')) AS mac, s.rssi, s.channel, s.received_at,
       rank() OVER (PARTITION BY s.scan_id, s.mac ORDER BY s.rssi DESC, s.id) AS row_num
FROM valid s
WHERE upper(trim(s.mac, ' ')) <> 'FF:FF:FF:FF:FF:FF'
