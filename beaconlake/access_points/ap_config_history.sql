WITH settings AS (
    SELECT DISTINCT ON (bssid, window_start) bssid, window_start, ssid, channel, encryption
    FROM networks_windowed
    WHERE bssid <> '' AND window_start IS NOT NULL
    GROUP BY bssid, window_start, ssid, channel, encryption
    ORDER BY count(*) DESC, min(id)
), runs AS (
    SELECT *, rank() OVER (PARTITION BY bssid ORDER BY window_start)
            - rank() OVER (PARTITION BY bssid, ssid, channel, encryption ORDER BY window_start)
              AS run
    FROM settings
)
SELECT bssid, CAST(rank() OVER versions AS INT) AS version, ssid, channel, encryption,
       min(window_start) AS valid_from, lead(min(window_start)) OVER versions AS valid_to,
       count(*) AS window_count
FROM runs
GROUP BY bssid, ssid, channel, encryption, run
WINDOW versions AS (PARTITION BY bssid ORDER BY min(window_start))
