SELECT n.id, n.scan_id, nullif(trim(n.ssid, ' '), '') AS ssid, upper(trim(n.bssid, ' ')) AS bssid,
       n.rssi, n.channel, upper(trim(n.encryption, ' ')) AS encryption, n.received_at,
       upper(trim(n.encryption, ' ')) IS NOT DISTINCT FROM 'OPEN' AS is_open_network
FROM (SELECT DISTINCT ON (scan_id, bssid) *
      FROM bronze_networks
      WHERE length(bssid) > 0 AND rssi >= -120 AND rssi <= 0
      ORDER BY rssi DESC, id) n
