WITH readings AS (
    SELECT 'networks' AS source, id, scan_id, bssid AS address, rssi FROM bronze_networks
    UNION
    SELECT 'stations', id, scan_id, mac, rssi FROM bronze_stations
), checked AS (
    SELECT *, CASE WHEN coalesce(address, '') = '' THEN 'missing_address'
                   WHEN rssi IS NULL OR rssi < -120 OR rssi > 0 THEN 'bad_rssi'
                   WHEN source = 'stations' AND upper(trim(address, ' ')) = 'FF:FF:FF:FF:FF:FF'
                   THEN 'broadcast' END AS flaw
    FROM readings
), judged AS (
    SELECT *, first(id) OVER (PARTITION BY source, scan_id, address, flaw ORDER BY rssi DESC, id)
              AS best_id
    FROM checked
)
SELECT source, id, scan_id, address, rssi, coalesce(flaw, 'superseded') AS reason,
       if(flaw IS NULL, best_id, NULL) AS kept_id
FROM judged
WHERE flaw IS NOT NULL OR id <> best_id
