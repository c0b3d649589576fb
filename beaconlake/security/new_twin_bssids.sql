WITH tenures AS (
    SELECT device_id, ssid, bssid, min(received_at) AS first_seen, max(received_at) AS last_seen,
           bool_or(is_open_network) AS was_open
    FROM sensor_networks
    WHERE bssid <> '' AND ssid IS NOT NULL AND received_at IS NOT NULL
    GROUP BY ALL
)
SELECT device_id, ssid, bssid, first_seen, last_seen,
       first(bssid) OVER seniority AS incumbent_bssid,
       first(first_seen) OVER seniority AS incumbent_since,
       left(bssid, 8) = left(incumbent_bssid, 8) AS same_maker, was_open
FROM tenures
WINDOW seniority AS (PARTITION BY device_id, ssid ORDER BY first_seen, bssid)
QUALIFY first_seen >= incumbent_since + INTERVAL 24 HOUR
