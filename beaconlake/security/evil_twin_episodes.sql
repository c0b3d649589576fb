WITH flagged AS (
    SELECT *, lag(window_start) OVER (PARTITION BY ssid ORDER BY window_start) AS previous_start
    FROM ssid_bssid_counts
    WHERE bssid_count > 1
), placed AS (
    SELECT *, max(if(previous_start = window_start - INTERVAL 30 MINUTE, NULL, window_start))
              OVER (PARTITION BY ssid ORDER BY window_start) AS episode_start
    FROM flagged
)
SELECT ssid, episode_start, max(window_start) + INTERVAL 30 MINUTE AS episode_end,
       count(DISTINCT window_start) AS window_count, max(placed.bssid_count) AS peak_bssid_count,
       count(DISTINCT bssid) AS bssid_count
FROM placed
JOIN networks_windowed USING (ssid, window_start)
GROUP BY ALL
