WITH kept AS (
    SELECT DISTINCT ON (scan_id, address) *
    FROM archive_restore
    WHERE kind = 'network' AND length(address) > 0 AND rssi >= -120 AND rssi <= 0
    ORDER BY rssi DESC, position
), readings AS (
    SELECT upper(trim(k.address, ' ')) AS bssid, nullif(trim(k.ssid, ' '), '') AS ssid,
           upper(trim(k.encryption, ' ')) AS encryption, k.channel, k.rssi,
           time_bucket(INTERVAL 30 MINUTE, k.received_at) AS window_start
    FROM kept k
), counted AS (
    SELECT *, CASE WHEN ssid IS NOT NULL AND window_start IS NOT NULL
                   THEN count(DISTINCT bssid) OVER (PARTITION BY ssid, window_start) END AS twins
    FROM readings
)
SELECT bssid, ssid, encryption, encryption IS NOT DISTINCT FROM 'OPEN' AS is_open_network, channel,
       window_start, -((-200 * sum(rssi) + count(*)) // (2 * count(*))) / 100 AS avg_rssi,
       min(rssi) AS min_rssi, max(rssi) AS max_rssi, count(*) AS scan_count,
       coalesce(twins > 1, false) AS is_suspicious, twins AS ssid_bssid_count
FROM counted
GROUP BY ALL
