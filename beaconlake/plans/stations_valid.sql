SELECT *
FROM bronze_stations
WHERE length(mac) > 0 AND rssi >= -120 AND rssi <= 0
  AND upper(trim(mac, ' ')) <> 'FF:FF:FF:FF:FF:FF'
