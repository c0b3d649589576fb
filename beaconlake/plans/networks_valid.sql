SELECT *
FROM bronze_networks
WHERE length(bssid) > 0 AND rssi >= -120 AND rssi <= 0
