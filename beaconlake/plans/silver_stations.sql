SELECT s.id, s.scan_id, upper(trim(s.mac, ' ')) AS mac, s.rssi, s.channel, s.received_at
FROM (SELECT DISTINCT ON (scan_id, mac) *
      FROM bronze_stations
      WHERE length(mac) > 0 AND rssi >= -120 AND rssi <= 0
      ORDER BY rssi DESC, id) s
WHERE upper(trim(s.mac, ' ')) <> 'FF:FF:FF:FF:FF:FF'
