SELECT scan_id, upper(trim(s.mac, ' ')) AS mac, rssi, received_at
FROM bronze_stations s
WHERE upper(trim(s.mac, ' ')) NOT IN ('', 'FF:FF:FF:FF:FF:FF')
  AND rssi >= -120 AND rssi <= 0 AND received_at IS NOT NULL
