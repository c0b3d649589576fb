WITH valid AS (
    SELECT DISTINCT * FROM bronze_networks WHERE length(bssid) > 0 AND rssi >= -120 AND rssi <= 0
)
SELECT n.id, n.scan_id, nullif(trim(n.ssid, ' '), '') AS ssid, upper(trim(n.bssid, ' ')) AS bssid,
       n.rssi, n.channel, upper(trim(n.encryption, ' ')) AS encryption, n.received_at,
       rank() OVER (PARTITION BY n.scan_id, n.bssid ORDER BY n.rssi DESC, n.id) AS row_num,
       upper(trim(n.encryption, ' ')) IS NOT DISTINCT FROM 'OPEN' AS is_open_network
FROM valid n
