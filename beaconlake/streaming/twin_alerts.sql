WITH arrivals AS (
    SELECT ssid, time_bucket(INTERVAL 30 MINUTE, received_at) AS window_start, bssid,
           min(received_at) AS arrived_at
    FROM network_sightings
    WHERE ssid IS NOT NULL
    GROUP BY ALL
)
SELECT ssid, window_start, lag(bssid) OVER queue AS first_bssid, bssid AS second_bssid,
       arrived_at AS alert_at, count(*) OVER (PARTITION BY ssid, window_start) AS bssid_count
FROM arrivals
WINDOW queue AS (PARTITION BY ssid, window_start ORDER BY arrived_at, bssid)
QUALIFY rank() OVER queue = 2
